"""Near-duplicate texts: a Jaccard join of word 5-grams by chosen paths.

A run samples about one gram of each text by a hash that all texts share, so
similar texts often sample the same gram and meet in its bucket. Runs repeat,
with new hashes, until a pair at the threshold is missed less often than the
target recall allows. In a bucket that a common gram has made large, each text goes on
to a further gram, chosen by hashes that belong to the bucket. Buckets are then
compared in full, pair by pair.

Equal texts are compared once. Large buckets are counted, never listed: each
text gets its number of links, and edges that keep its group connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.io import checkpointed
from tallyfold.llm.base import read, slices

GRAM, SIMILARITY, RECALL = 5, 0.8, 0.9999
#: Texts of a bucket above which it is split on a further gram, and how many further grams each of its texts tries.
SPLIT, TRIES = 1_000, 2
#: Texts of a bucket that are compared with each other at once, and the most grams that they have on average.
BLOCK, BLOCK_GRAMS = 2_000, 2_000_000
#: Values that are sorted at once while texts are compared.
SHARE = 1 << 18
#: Edges for each stored file, beyond the first few files.
FILE_EDGES = 100_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each value."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def grams(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's word 5-grams; a text of fewer words is one gram, an empty one has none."""
    found = (text or "").encode("utf-8", "surrogatepass").split()
    if not found:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(crc32, found), np.uint64, len(found))
    n = max(1, len(ids) - GRAM + 1)
    h = np.full(n, len(ids) if len(ids) < GRAM else GRAM, np.uint64)
    for k in range(min(GRAM, len(ids))):
        h = mixed(h + ids[k : k + n])
    return np.unique(h)


def sampled(found: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """Grams that the runs choose from one text: each run takes 1 / similarity on average, small texts give all."""
    if not len(found):
        return found
    # Texts at the threshold share `similarity` of the larger one's grams, so a run misses them with probability 1 / e.
    runs = ceil(-log(1 - RECALL)) + 2
    bar = min(1.0, 1 / similarity / len(found))
    if bar == 1.0:
        return found
    chosen = np.zeros(len(found), bool)
    for run in range(runs):
        chosen |= mixed(found + np.uint64((run + 1) * int(_MIX) % 2**64)) < np.uint64(int(bar * 2**64))
    return found[chosen]


def text_id(column: str = "text") -> Column:
    """Equal texts have equal ids; null counts as empty."""
    return F.md5(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary"))


def _sampled_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = [grams(t) for t in batch["text"].to_pylist()]
        columns = [pa.array([sampled(f).view(np.int64) for f in found], pa.list_(pa.int64())), pa.array([len(f) for f in found], pa.int64())]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_id"], *columns], ["doc_id", "text_id", "keys", "grams"])


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``text_id, keys``: the buckets in which a text meets others, from its sampled grams, each with its number of blocks.

    Buckets with the same texts are kept once. A large one is replaced by those of a further gram of each
    text: of its other sampled grams, the ones that come first by hashes of the bucket, so that similar texts
    mostly choose alike. Texts with a single gram have no other and stay together.
    """
    members = texts.select("text_id", "grams", F.explode("keys").alias("key"))

    def alike(df: DataFrame) -> DataFrame:
        total = F.sum(F.xxhash64("text_id").cast("decimal(38,0)"))
        blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("grams") / BLOCK_GRAMS)).cast("int")
        return df.groupBy("key").agg(F.count(F.lit(1)).alias("n"), total.alias("sum"), blocks.alias("blocks")).where("n > 1")

    def once(buckets: DataFrame) -> DataFrame:
        return buckets.groupBy("n", "sum").agg(F.min_by(F.struct("key", "blocks"), "key").alias("b")).select("b.*")

    sizes = checkpointed(alike(members))
    large = members.join(sizes.where(F.col("n") > SPLIT).select("key"), "key").join(texts.select("text_id", "keys"), "text_id")
    others = F.when(F.size("keys") > 1, F.filter("keys", lambda x: x != F.col("key"))).otherwise(F.col("keys"))

    def chosen(number: int) -> Column:
        return F.array_min(F.transform(others, lambda x: F.struct(F.xxhash64("key", x, F.lit(number)), x.alias("further"))))["further"]

    again = large.select("text_id", "grams", "key", F.explode(F.array_distinct(F.array(*map(chosen, range(TRIES))))).alias("further"))
    again = again.select("text_id", "grams", F.xxhash64(F.least("key", "further"), F.greatest("key", "further")).alias("key")).distinct()
    kept = members.join(once(sizes.where(F.col("n") <= SPLIT)), "key").unionByName(again.join(once(alike(again)), "key"))
    return kept.groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("key", "blocks"))).alias("keys"))


def _common(groups: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values each group of ``left`` has in common with each one of ``right``."""
    total = np.zeros((len(left), len(right)), np.float32)
    every = np.concatenate(groups).view(np.uint64)
    owner = np.repeat(np.arange(len(groups), dtype=np.int32), [len(g) for g in groups])
    shares = np.uint64(len(every) // SHARE + 1)
    for share in range(int(shares)):  # equal values are in one share, so that only a share is sorted at once
        part = every % shares == share
        _, column, count = np.unique(every[part], return_inverse=True, return_counts=True)
        held = count[column] > 1  # what only one text has is common to no pair
        rows, column = owner[part][held], (np.cumsum(count > 1) - 1)[column[held]]
        width = int((count > 1).sum())
        for first in range(0, width, 1024):
            own = (column >= first) & (column < first + 1024)
            table = np.zeros((len(groups), min(1024, width - first)), np.float32)
            table[rows[own], column[own] - first] = 1
            total += table[left] @ table[right].T
    return total


def _linked(sets: list[np.ndarray], others: list[np.ndarray], left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Which texts of ``left`` and ``right`` reach the similarity and meet in no earlier bucket."""
    size = np.array([len(s) for s in sets], np.float32)
    both = _common(sets, left, right)
    close = np.zeros(both.shape, bool)
    for k in range(0, len(left), 256):  # in strips, as each step makes a table of its own
        rows = slice(k, k + 256)
        close[rows] = both[rows] >= similarity * (size[left[rows], None] + size[right] - both[rows]) - 1e-3
    del both
    if any(len(o) for o in others):
        close &= _common(others, left, right) == 0
    return close


def _compare(batches: Iterator[pa.RecordBatch], similarity: float = SIMILARITY) -> Iterator[pa.RecordBatch]:
    """Links and connecting edges of each bucket; its rows come one after another."""

    def bucket(key: int, rows: dict[str, tuple]) -> list[tuple[str, int, str]]:
        names = list(rows)
        if len(names) < 2:
            return []
        sides = np.array([rows[n][3] for n in names])
        left = right = np.arange(len(names))
        if sides.any():  # two blocks of a large bucket: pairs inside a block are compared elsewhere
            left, right = np.flatnonzero(sides == 1), np.flatnonzero(sides == 2)
        linked = _linked([rows[n][0] for n in names], [rows[n][1][rows[n][1] < key] for n in names], left, right, similarity)
        close = np.zeros((len(names), len(names)), bool)
        close[np.ix_(left, right)] = linked
        close[np.ix_(right, left)] = linked.T
        np.fill_diagonal(close, False)
        copies = np.array([rows[n][2] for n in names], np.int64)
        links = np.concatenate([close[k : k + 256] @ copies for k in range(0, len(names), 256)])
        found, seen = [], np.zeros(len(names), bool)
        for k in np.flatnonzero(links):
            if seen[k]:
                continue
            group, edge = np.zeros(len(names), bool), np.array([k])
            group[k] = True
            while len(edge):
                near = close[edge].any(0) & ~group
                group |= near
                edge = np.flatnonzero(near)
            seen |= group
            found += [(names[j], int(links[j]), names[k]) for j in np.flatnonzero(group)]
        return found

    def out(found: list[tuple[str, int, str]]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string()), strict=True)], ["text_id", "links", "root"])

    now, rows, found = None, {}, []
    for batch in batches:
        columns = [batch[c].to_pylist() for c in ("key", "part", "text_id", "copies", "side")]
        for k, (key, part, name, copies, side) in enumerate(zip(*columns, strict=True)):
            if (key, part) != now:
                if rows:
                    found += bucket(now[0], rows)
                now, rows = (key, part), {}
            rows[name] = (np.frombuffer(batch["grams"][k].as_py(), np.uint64), np.array(batch["keys"][k].as_py(), np.int64), copies, side)
        if len(found) > 10_000:
            yield out(found)
            found = []
    yield out(found + (bucket(now[0], rows) if rows else []))


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` of each node in ``a, b``: its group's least node, by alternating stars.

    Each step joins every neighbour of a node to the least of them, until nothing changes. ``edges`` are
    stored ones, as they are counted first: a step is stored in as many files as its edges need.
    """
    files = 8 + edges.count() // FILE_EDGES
    edges, before = checkpointed(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().coalesce(files)), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        edges = checkpointed(small.coalesce(files))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, text_id, group_id, class_id, n_links`` of every row of ``docs``.

    ``group_id`` is the same for all texts that links join, whether or not they have a ``doc_id``.
    ``class_id`` is the least ``doc_id`` among the texts that links of similarity 0.8 or more join, and
    ``n_links`` the number of other rows that a row has a link to, equal texts included. Texts without
    words are linked to equal texts only.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_id().alias("text_id"))
    keyed = rows.mapInArrow(_sampled_keys, "doc_id long, text_id string, keys array<long>, grams long")
    texts = checkpointed(keyed.groupBy("text_id").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("keys").alias("keys"), F.first("grams").alias("grams")))
    meeting = shared_buckets(texts.select("text_id", "keys", "grams"))

    def with_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [grams(t).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["text_id"], batch["copies"], batch["keys"], pa.array(sets, pa.binary())], ["text_id", "copies", "keys", "grams"])

    wanted = meeting.join(texts.select("text_id", "first_id", "copies"), "text_id")
    one = rows.join(wanted, "text_id").where(F.col("doc_id").eqNullSafe(F.col("first_id"))).select("text_id", "copies", "keys", "text")
    pair = "array<struct<key:long,blocks:int>>"
    sets = one.mapInArrow(with_grams, f"text_id string, copies long, keys {pair}, grams binary")
    each = sets.select("text_id", "copies", "grams", F.explode("keys").alias("at"), F.col("keys.key").alias("keys"))
    # A bucket of several blocks is compared in pairs of blocks, each in a place of its own.
    blocks = F.col("at.blocks")
    own = F.pmod(F.xxhash64("text_id"), blocks).cast("int")
    parts = F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: F.struct((F.least(own, b) * blocks + F.greatest(own, b)).alias("part"), F.when(b == own, 0).when(own < b, 1).otherwise(2).alias("side")))
    each = each.select("text_id", "copies", "grams", "keys", F.col("at.key").alias("key"), F.explode(parts).alias("p")).select("text_id", "copies", "grams", "keys", "key", "p.part", "p.side")
    compared = each.repartition("key", "part").sortWithinPartitions("key", "part").mapInArrow(_compare, "text_id string, links long, root string")
    compared = checkpointed(compared)

    links = compared.groupBy("text_id").agg(F.sum("links").alias("links"))
    grouped = components(compared.select(F.col("text_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "text_id")
    found = texts.select("text_id", "first_id", "copies").join(links, "text_id", "left").join(grouped, "text_id", "left")
    found = found.withColumn("root", F.coalesce("root", "text_id"))
    least = found.groupBy("root").agg(F.min("first_id").alias("class_id"))
    found = found.join(least, "root").select("text_id", F.col("root").alias("group_id"), "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("doc_id", "text_id").join(found, "text_id")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to and its number of links."""
    return near_duplicate_classes(read(spark, sf_dir, "documents")).select("doc_id", "class_id", "n_links")
