"""Exact nearest binary codes by multi-index hashing with growing radii.

Codes are cut into 16-bit segments, and each partition of the codes has one
table per segment. A query first looks up its own segment values, then those
one bit away, and so on. Once every segment has been searched to radius r, any
code not seen differs in more than r bits of each segment, so it is at least
``segments * (r + 1)`` bits away; when the kth verified distance is below that,
the result is complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.llm.base import read

SEGMENT = 16
#: Distinct query codes that one pass over the index holds in memory.
QUERY_BLOCK = 50_000
#: Codes of one local index.
INDEX_ROWS = 1 << 20

#: Segment differences of each weight, as 16-bit masks.
MASKS = [np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT), r)], np.int64) for r in range(SEGMENT + 1)]


def sign_codes(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, code``: one bit per dimension, set where the value is above 0, padded to whole segments.

    Rows without an id or a vector have no code; missing values inside a vector count as 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for v in batch["vector"]:
                bits = np.nan_to_num(v.values.to_numpy(zero_copy_only=False).astype(float)) > 0
                codes.append(np.packbits(np.pad(bits, (0, -len(bits) % SEGMENT))).tobytes())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(codes, pa.binary())], ["id", "code"])

    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0)).mapInArrow(run, "id long, code binary")


class SegmentIndex:
    """Lookup tables from segment values to the codes that have them."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes
        self.order = [np.argsort(c, kind="stable") for c in codes.T]
        self.ends = [np.concatenate([[0], np.cumsum(np.bincount(c, minlength=1 << SEGMENT))]) for c in codes.T]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes, nearest first and then by id."""
        seen = np.zeros(len(self.ids), bool)
        rows, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius, masks in enumerate(MASKS):
            found = []
            for order, ends, value in zip(self.order, self.ends, query.astype(np.int64), strict=True):
                first, end = ends[value ^ masks], ends[(value ^ masks) + 1]
                size = end - first
                at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                found.append(order[at])
            new = np.unique(np.concatenate(found))
            new = new[~seen[new]]
            seen[new] = True
            rows = np.concatenate([rows, new])
            distances = np.concatenate([distances, np.bitwise_count(self.codes[new] ^ query).sum(1, dtype=np.int64)])
            best = np.lexsort((self.ids[rows], distances))[:k]
            rows, distances = rows[best], distances[best]
            if len(rows) == min(k, len(self.ids)) and (distances.max(initial=0) < len(query) * (radius + 1)):
                break
        return self.ids[rows], distances


def nearest_codes(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, neighbour_id, distance``: the k codes nearest to each query, without the query's own id.

    Both frames have ``id, code``; codes of another length than the query's are never its neighbours.
    Equal distances are ranked by id. Of rows with equal codes only the k + 1 with the least ids can be
    in a result, so the others are not indexed.
    """
    spark = index.sparkSession
    # A hot code keeps k + 1 rows in every task before the shuffle.
    nth = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    index = index.distinct().withColumn("nth", nth).where(F.col("nth") <= k + 1).select("id", "code")
    wanted = queries.select("code").distinct()
    blocks = 1 + wanted.count() // QUERY_BLOCK
    near = None
    for block in range(blocks):
        codes = [bytes(r[0]) for r in wanted.where(F.pmod(F.xxhash64("code"), F.lit(blocks)) == block).collect()]
        shared = spark.sparkContext.broadcast(sorted(codes))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            def flush(ids: list[np.ndarray], codes: list[bytes]) -> Iterator[pa.RecordBatch]:
                all_ids, sizes = np.concatenate(ids), np.array([len(c) for c in codes])
                for size in np.unique(sizes):
                    own = np.flatnonzero(sizes == size)
                    local = SegmentIndex(all_ids[own], np.frombuffer(b"".join(codes[i] for i in own), ">u2").reshape(len(own), -1).astype(np.uint16))
                    for query in shared.value:
                        if len(query) == size:
                            found, far = local.nearest(np.frombuffer(query, ">u2").astype(np.uint16), k + 1)
                            yield pa.RecordBatch.from_arrays([pa.array([query] * len(found), pa.binary()), pa.array(found), pa.array(far)], ["code", "neighbour_id", "distance"])

            ids, codes, n = [], [], 0
            for batch in batches:
                ids.append(batch["id"].to_numpy())
                codes += batch["code"].to_pylist()
                n += batch.num_rows
                if n >= INDEX_ROWS:
                    yield from flush(ids, codes)
                    ids, codes, n = [], [], 0
            if n:
                yield from flush(ids, codes)

        part = index.mapInArrow(search, "code binary, neighbour_id long, distance long")
        near = part if near is None else near.unionByName(part)
    order = Window.partitionBy("code").orderBy("distance", "neighbour_id")
    near = near.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1).drop("nth")
    found = queries.distinct().withColumnRenamed("id", "query_id").join(near, "code").where("query_id != neighbour_id")
    rank = F.row_number().over(Window.partitionBy("query_id", "code").orderBy("distance", "neighbour_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest sign codes of every embedding whose id is divisible by 100, among all embeddings."""
    codes = sign_codes(read(spark, sf_dir, "embeddings"), "vec_id", "embedding")
    return nearest_codes(codes, codes.where("id % 100 = 0"), 10)
