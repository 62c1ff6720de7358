"""Finding benchmark passages in documents by winnowing.

Texts are compared as lower-case words. Of every run of consecutive word
5-grams that a 10-word window spans, the one with the least hash is kept, in
documents and in benchmark items alike; two texts that share a window thus
share a kept 5-gram. Shared fingerprints are extended on both sides and the
words compared, so no window is missed and none is reported by chance.

The benchmark is a stated query set. It is searched in blocks of bounded size,
each in one pass of the same stage, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.base import read, slices

#: Words of a window and of a fingerprinted gram. Items with fewer words are one window.
WINDOW, GRAM = 10, 5
#: Bytes of benchmark text that one pass holds in memory.
BLOCK_BYTES = 32 << 20

#: Bytes of words keep their value, A-Z in lower case; all others separate words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_MIX = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """Lower-case words of a text: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def gram_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` word ids."""
    n = len(ids) - size + 1
    h = np.zeros(max(0, n), np.uint64)
    for k in range(size if n > 0 else 0):
        h = (h + ids[k : k + n].astype(np.uint64) + np.uint64(1)) * _MIX
        h ^= h >> np.uint64(29)
    return h


def winnow(ids: np.ndarray, size: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams kept from windows of ``span`` known words (ids above 0)."""
    known = np.concatenate([[0], np.cumsum(ids > 0)])
    starts = np.flatnonzero(known[span:] - known[:-span] == span)
    hashes = gram_hashes(ids, size)
    best, at = hashes[starts + span - size], starts + span - size
    for k in range(span - size - 1, -1, -1):
        h = hashes[starts + k]
        less = h < best
        best, at = np.where(less, h, best), np.where(less, starts + k, at)
    at = np.unique(at)
    return at, hashes[at]


class Fingerprints:
    """Kept grams of items that have windows of ``span`` words."""

    def __init__(self, ids: np.ndarray, item: np.ndarray, size: int, span: int):
        self.size, self.span, self.item = size, span, np.pad(item, span)
        self.ids = np.pad(ids, span)
        at, hashes = winnow(self.ids, size, span)
        order = np.argsort(hashes, kind="stable")
        self.at, self.hashes = at[order], hashes[order]

    def matches(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the windows in ``ids`` that occur in an item, and the item of each; one row per occurrence."""
        found, around = [], self.span - self.size
        at, hashes = winnow(ids, self.size, self.span) if len(ids) >= self.span else (np.zeros(0, np.int64),) * 2
        first, end = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, side="right")
        hit = np.flatnonzero(end > first)
        padded = np.pad(ids, self.span)
        for k in range(int((end - first).max(initial=0))):
            hit = hit[end[hit] - first[hit] > k]
            p, q = at[hit] + self.span, self.at[first[hit] + k]
            steps = np.arange(-around, self.span)
            same = padded[p[:, None] + steps] == self.ids[q[:, None] + steps]
            run = np.pad(np.cumsum(same & (padded[p[:, None] + steps] > 0), axis=1), ((0, 0), (1, 0)))
            row, shift = np.nonzero(run[:, self.span :] - run[:, : -self.span] == self.span)
            found.append((p[row] - self.span - around + shift, self.item[q[row]]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


class Benchmark:
    """Word ids and fingerprints of one block of benchmark items."""

    def __init__(self, names: list[str], texts: list[str | None]):
        self.names = np.array(names, object)
        self.vocabulary: dict[bytes, int] = {}
        coded = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(t)], np.int64) for t in texts]
        self.parts = []
        for span in sorted({min(len(x), WINDOW) for x in coded} - {0}):
            own = [(k, x) for k, x in enumerate(coded) if min(len(x), WINDOW) == span]
            ids = np.concatenate([np.append(x, 0) for _, x in own])
            item = np.concatenate([np.full(len(x) + 1, k) for k, x in own])
            self.parts.append(Fingerprints(ids, item, GRAM if span == WINDOW else span, span))

    def search(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[list[str]]]:
        """For each text: its words, the runs of hit words (first, end), and the names of the items found."""
        counts, ids = np.zeros(len(texts), np.int64), []
        for k, text in enumerate(texts):
            found = words(text)
            counts[k] = len(found)
            ids.append(np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.int64, len(found)))
            ids.append(np.zeros(1, np.int64))
        stream = np.concatenate(ids) if ids else np.zeros(0, np.int64)
        ends = np.cumsum(counts + 1)
        runs: list[list[tuple[int, int]]] = [[] for _ in texts]
        names: list[list[str]] = [[] for _ in texts]
        change, pairs = np.zeros(len(stream) + 1, np.int64), []
        for part in self.parts:
            starts, items = part.matches(stream)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + part.span, -1)
            pairs.append(np.stack([np.searchsorted(ends, starts, side="right"), items], 1))
        for doc, item in np.unique(np.concatenate(pairs), axis=0).tolist() if pairs else []:
            names[doc].append(self.names[item])
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).reshape(-1, 2)
        for first, end in edges.tolist():
            doc = int(np.searchsorted(ends, first, side="right"))
            base = int(ends[doc] - counts[doc] - 1)
            runs[doc].append((first - base, end - base))
        return counts, runs, names


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add to every document ``n_words``, ``hit_runs`` (first and end word) and ``items`` (distinct item ids as text).

    Null and empty texts have no words; benchmark rows without words match nothing, and a
    null item id reads as empty text. Columns of ``docs`` with these names are replaced.
    """
    found = "n_words long, hit_runs array<struct<first:int,end:int>>, items array<string>"
    docs = docs.drop("n_words", "hit_runs", "items").withColumns({c.split()[0]: F.lit(None).cast(c.split()[1]) for c in found.split(", ")})
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES

    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toPandas()
        shared = docs.sparkSession.sparkContext.broadcast((rows["item_id"].tolist(), rows["text"].tolist()))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            bench = Benchmark(*shared.value)
            for batch in slices(batches, "text"):
                counts, runs, names = bench.search(batch["text"].to_pylist())
                old_runs, old_names = batch["hit_runs"].to_pylist(), batch["items"].to_pylist()
                runs = [[*(tuple(r.values()) for r in old or ()), *new] for old, new in zip(old_runs, runs, strict=True)]
                names = [[*(old or ()), *new] for old, new in zip(old_names, names, strict=True)]
                pair = pa.struct([("first", pa.int32()), ("end", pa.int32())])
                new = {"n_words": pa.array(counts), "hit_runs": pa.array([[{"first": a, "end": b} for a, b in r] for r in runs], pa.list_(pair)), "items": pa.array(names, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays([new.get(c, batch.column(k)) for k, c in enumerate(batch.schema.names)], batch.schema.names)

        docs = docs.mapInArrow(search, docs.schema)
    return docs.withColumn("items", F.array_sort(F.array_distinct("items")))


def hit_words() -> Column:
    """Words in any of ``hit_runs``; runs of several passes may overlap."""
    ordered = F.array_sort("hit_runs")
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def grown(s: Column, r: Column) -> Column:
        fresh = F.greatest(F.lit(0), r["end"] - F.greatest(r["first"], s["end"]))
        return F.struct((s["n"] + fresh).alias("n"), F.greatest(s["end"], r["end"]).alias("end"))

    return F.aggregate(ordered, start, grown, lambda s: s["n"])


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the number of words that lie in benchmark passages, and the items found."""
    found = find_passages(read(spark, sf_dir, "documents").select("doc_id", "text"), read(spark, sf_dir, "benchmark"))
    n_hit = hit_words()
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
