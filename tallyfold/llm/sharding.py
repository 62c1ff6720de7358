"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Rows and virtual nodes hash to the cells of a ring. A row belongs to the next
node clockwise; once that node's shard holds its share, further rows continue
clockwise to the next shard with room. Shares add up to the number of rows, so
row counts of any two shards differ by one at most.

Only counts per cell are ever put in order: the ring has a fixed number of
cells, and each row finds its place from its rank inside its cell. Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.llm.base import read

#: Cells of the ring, and virtual nodes of each shard.
CELLS, NODES = 16_384, 64


def ring(spark: SparkSession, shards: int) -> DataFrame:
    """``cell, node, shard``: the next virtual node clockwise of every cell, in the cell itself or after it.

    A shard's nodes lie where they do whatever the number of shards, so a further shard only adds its own.
    """
    nodes = spark.range(shards * NODES).select(F.floor(F.col("id") / NODES).cast("int").alias("shard"), F.xxhash64(F.lit("node"), "id").alias("hash"))
    nodes = nodes.groupBy(F.pmod("hash", F.lit(CELLS)).alias("cell")).agg(F.min_by("shard", "hash").alias("shard"))
    placed = spark.range(CELLS).withColumnRenamed("id", "cell").join(nodes, "cell", "left").withColumn("at", F.when(F.col("shard").isNotNull(), F.struct("cell", "shard")))
    onward = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    node = F.coalesce(F.last("at", ignorenulls=True).over(onward), F.min("at").over(Window.partitionBy(F.lit(0))))
    return placed.select("cell", node["cell"].alias("node"), node["shard"].alias("shard"))


def _flow(shards: int) -> Column:
    """Send waiting rows clockwise, twice round the ring, into shards with room.

    Folds ``stops`` (shard and rows that leave each node) from ``free`` (room of each shard).
    The result lists runs of the queue of waiting rows: shard, first and end in the queue, first slot.
    """
    start = F.struct(
        F.col("free").alias("free"),
        F.lit(0).cast("long").alias("queued"),
        F.lit(0).cast("long").alias("placed"),
        F.expr("cast(array() as array<struct<shard:int,first:bigint,end:bigint,slot:bigint>>)").alias("runs"),
    )

    def step(state: Column, stop: Column) -> Column:
        room = F.get(state["free"], stop["shard"])
        queued = state["queued"] + stop["leaving"]
        take = F.least(room, queued - state["placed"])
        run = F.struct(stop["shard"].alias("shard"), state["placed"].alias("first"), (state["placed"] + take).alias("end"), (F.get(F.col("share"), stop["shard"]) - room).alias("slot"))
        return F.struct(
            F.transform(state["free"], lambda x, i: F.when(i == stop["shard"], x - take).otherwise(x)).alias("free"),
            queued.alias("queued"),
            (state["placed"] + take).alias("placed"),
            F.when(take > 0, F.concat(state["runs"], F.array(run))).otherwise(state["runs"]).alias("runs"),
        )

    again = F.transform("stops", lambda s: F.struct(s["node"].alias("node"), s["shard"].alias("shard"), F.lit(0).cast("long").alias("leaving")))
    return F.aggregate(F.concat("stops", again), start, step, lambda s: s["runs"])


def bounded_ring(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Rows with equal keys are ranked by their other columns; a null key hashes like any
    other value. An empty table stays empty. Existing columns of these two names are replaced.
    """
    spark = rows.sparkSession
    kept_columns = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select(*kept_columns, F.pmod(F.xxhash64(key), F.lit(CELLS)).alias("_cell"))
    cells = ring(spark, shards).join(rows.groupBy(F.col("_cell").alias("cell")).agg(F.count(F.lit(1)).alias("n")), "cell", "left").na.fill(0, ["n"])
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("n").over(everything)
    share = F.expr(f"total div {shards}") + F.when(F.col("shard") < F.col("total") % shards, 1).otherwise(0)
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("total", total).withColumn("share", share)
    cells = cells.withColumn("first_slot", F.coalesce(F.sum("n").over(before), F.lit(0)))
    cells = cells.withColumn("stay", F.greatest(F.lit(0), F.least(F.col("n"), F.col("share") - F.col("first_slot"))))
    cells = cells.withColumn("leave", F.col("n") - F.col("stay"))
    # Rows queue in the order of their nodes on the ring; cells behind the last node belong to the first.
    queue = Window.orderBy("node", "cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("first_queued", F.coalesce(F.sum("leave").over(queue), F.lit(0)))

    stops = cells.groupBy("node", "shard").agg(F.sum("leave").alias("leaving")).agg(F.array_sort(F.collect_list(F.struct("node", "shard", "leaving"))).alias("stops"))
    held = cells.groupBy("shard").agg(F.max("total").alias("total"), F.sum("stay").alias("stay"))
    held = held.agg(F.map_from_entries(F.collect_list(F.struct("shard", "stay"))).alias("held"), F.max("total").alias("total"))
    numbers = F.sequence(F.lit(0), F.lit(shards - 1))
    shares = F.transform(numbers, lambda s: F.expr(f"total div {shards}") + F.when(s < F.col("total") % shards, 1).otherwise(0))
    free = F.transform(numbers, lambda s: F.get("share", s) - F.coalesce(F.element_at("held", s), F.lit(0).cast("long")))
    one = F.lit(0).alias("one")
    flow = stops.select("stops", one).join(held.select(one, "held", "total"), "one").withColumn("share", shares).withColumn("free", free)
    flow = flow.select("one", _flow(shards).alias("runs"))

    # Each cell keeps the runs that its own waiting rows fall into.
    mine = F.filter("runs", lambda r: (r["end"] > F.col("first_queued")) & (r["first"] < F.col("first_queued") + F.col("leave")))
    cells = cells.withColumn("one", F.lit(0)).join(F.broadcast(flow), "one")
    cells = cells.where("n > 0").select(F.col("cell").alias("_cell"), F.col("shard").alias("_home"), "first_slot", "stay", "first_queued", mine.alias("runs"))

    rank = F.row_number().over(Window.partitionBy("_cell").orderBy(F.xxhash64(key, F.lit(1)), *kept_columns)) - 1
    rows = rows.withColumn("_rank", rank).join(F.broadcast(cells), "_cell")  # CELLS rows at most
    queued = F.col("first_queued") + F.col("_rank") - F.col("stay")
    run = F.get(F.filter("runs", lambda r: r["end"] > queued), F.lit(0))
    home = F.col("_rank") < F.col("stay")
    shard = F.when(home, F.col("_home")).otherwise(run["shard"])
    slot = F.when(home, F.col("first_slot") + F.col("_rank")).otherwise(run["slot"] + queued - run["first"])
    return rows.select(*kept_columns, shard.alias("shard"), slot.alias("slot"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt to 16 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    docs = read(spark, sf_dir, "documents").select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = bounded_ring(docs, "doc_id", 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
