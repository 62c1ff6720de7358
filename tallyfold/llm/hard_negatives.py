"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Vectors are fixed-point numbers, and every score is their exact inner product.
It is worked out in residues: the component matrices are multiplied modulo a
few small primes in float32, where no sum leaves the exact range, and the
Chinese remainder theorem gives the signed score back. Spark joins blocks of
rows with blocks of anchors, so no anchor's scores are ever in one place: each
block keeps its best candidates, and the best of those are taken over all
blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.whitening import is_whole

#: Largest primes below 1,024; a residue is at most 510 from zero.
PRIMES = (1021, 1019, 1013, 1009, 997, 991)
#: Dimensions per float32 product: 64 * 510 ** 2 is below 2 ** 24, up to which float32 counts exactly.
DIMENSIONS = 64
#: Rows of a block, anchors of a block, and anchors that are scored at a time.
BLOCK_ROWS, BLOCK_ANCHORS, STRIP = 1 << 14, 1 << 11, 64
#: Components of all anchors up to which every executor gets all anchors, without a shuffle of the rows.
HELD_COMPONENTS = 8 << 20


def fixed_point(vectors: pa.Array, scale: float) -> np.ndarray:
    """``floor(scale * x)`` of all components as int64; shorter vectors end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(vectors), sizes.max(initial=0)), np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    if np.abs(values).max(initial=0) >= 1 << 62:
        raise ValueError("components are too great for exact scores")
    found[np.arange(found.shape[1]) < sizes[:, None]] = values
    return found


class Residues:
    """A matrix of whole numbers modulo small primes, as float32 from ``-prime // 2`` to ``prime // 2``."""

    def __init__(self, vectors: np.ndarray, primes: tuple[int, ...]):
        self.primes, self.parts = primes, []
        for prime in primes:
            rest = np.mod(vectors, prime)
            self.parts.append(np.where(rest > prime // 2, rest - prime, rest).astype(np.float32))

    def scores(self, other: Residues, rows: slice) -> np.ndarray:
        """Exact inner products of some rows of this matrix with all rows of another."""
        scores, product = np.zeros((len(self.parts[0][rows]), len(other.parts[0])), np.int64), 1
        for prime, left, right in zip(self.primes, self.parts, other.parts, strict=True):
            rest, shared = np.zeros(scores.shape, np.int64), min(left.shape[1], right.shape[1])
            for k in range(0, shared, DIMENSIONS):
                part = slice(k, min(k + DIMENSIONS, shared))
                rest += (left[rows, part] @ right[:, part].T).astype(np.int64)
            # The next digit in mixed radix: what must be added to agree with this residue too.
            scores = scores + product * ((rest - scores) % prime * pow(product, -1, prime) % prime)
            product *= prime
        return np.where(scores > product // 2, scores - product, scores)


def enough_primes(left: np.ndarray, right: np.ndarray) -> tuple[int, ...]:
    """As many primes as tell all inner products of the rows apart, by the lengths of the longest rows."""
    longest = [np.sqrt((m.astype(float) ** 2).sum(1).max(initial=0)) for m in (left, right)]
    for count in range(1, len(PRIMES) + 1):
        if np.prod(PRIMES[:count], dtype=float) > 2.01 * longest[0] * longest[1] + 2:
            return PRIMES[:count]
    raise ValueError("vectors are too long for exact scores")


def _message(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _table(message: bytes) -> pa.Table:
    return pa.ipc.open_stream(message).read_all().combine_chunks()


def _row_blocks(rows: DataFrame) -> DataFrame:
    """All rows in messages of up to ``BLOCK_ROWS`` rows, made where the rows are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for k in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(k, BLOCK_ROWS)
                if held and sum(b.num_rows for b in held) + part.num_rows > BLOCK_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array([_message(pa.Table.from_batches(held))], pa.binary())], ["rows"])
                    held = []
                held.append(part)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([_message(pa.Table.from_batches(held))], pa.binary())], ["rows"])

    return rows.mapInArrow(run, "rows binary")


def _meet(rows: DataFrame, anchors: DataFrame, slots: int, held: bool, choose: Callable[..., pa.Table], schema: str, scale: float) -> DataFrame:
    """``choose(anchors, rows, k, scores, same_label)`` for anchor k of each block of anchors and each block of rows."""

    def pack(group: pa.Table) -> pa.Table:
        return pa.table({"slot": group["slot"][:1], "anchors": pa.array([_message(group.drop(["slot"]))], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ours, theirs = _table(batch["anchors"][k].as_py()), _table(batch["rows"][k].as_py())
                theirs = theirs.sort_by("id")
                labels = pd.factorize(np.concatenate([ours["label"].to_numpy(), theirs["label"].to_numpy()]))[0]
                left, right = (fixed_point(t["vector"].combine_chunks(), scale) for t in (ours, theirs))
                primes = enough_primes(left, right)
                left, right = Residues(left, primes), Residues(right, primes)
                for first in range(0, len(ours), STRIP):
                    strip = enumerate(left.scores(right, slice(first, first + STRIP)), first)
                    found = [choose(ours, theirs, at, scores, labels[at] == labels[len(ours) :]) for at, scores in strip]
                    yield from pa.concat_tables(found).combine_chunks().to_batches()

    slot = F.pmod(F.xxhash64("id"), F.lit(slots)).alias("slot")
    blocks = anchors.select(slot, "*").groupBy("slot").applyInArrow(pack, "slot long, anchors binary")
    every = _row_blocks(rows).select("rows", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot"))
    return every.join(F.broadcast(blocks) if held else blocks, "slot").select("anchors", "rows").mapInArrow(run, schema)


def _first(found: DataFrame, keys: list[str], score: str, key: str, count: int, name: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), key))
    return found.withColumn(name, place).where(F.col(name) <= count)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, key: str = "id", label: str = "label", vector: str = "vector",
    positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: float = 256,
) -> DataFrame:
    """For each anchor and positive the best-scoring rows of other labels within ``percent`` of the positive's score.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. An anchor's
    positives are its best-scoring other rows of the same label. Equal scores are ranked by id. Components
    are rounded down to steps of ``1 / scale``, and scores count in squared steps.

    Rows without an id or label, or whose vector is missing or has a missing or infinite entry, take no part.
    Shorter vectors count as ending in zeros. Of anchors that repeat an id the one with the least label and
    vector stands; other rows that repeat an id each count, but never for the anchor of that id. An anchor
    without positives, and a positive without rows in range, have no result.
    """
    columns = [F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vector")]
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & is_whole(vector)
    rows, anchors = rows.where(usable).select(*columns), rows.where(usable & is_anchor).select(*columns)
    anchors = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.label", "a.vector")
    size = anchors.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.size("vector")), F.lit(0)).alias("components")).first()
    slots, held = 1 + size["rows"] // BLOCK_ANCHORS, size["components"] <= HELD_COMPONENTS
    low, high = percent

    def closest(ours: pa.Table, theirs: pa.Table, k: int, scores: np.ndarray, same: np.ndarray) -> pa.Table:
        anchor, ids = ours["id"][k].as_py(), theirs["id"].to_numpy()
        at = np.flatnonzero(same & (ids != anchor))
        at = at[np.argsort(-scores[at], kind="stable")[:positives]]
        return pa.table({"anchor_id": np.full(len(at), anchor), "positive_id": ids[at], "positive_score": scores[at]})

    def in_range(ours: pa.Table, theirs: pa.Table, k: int, scores: np.ndarray, same: np.ndarray) -> pa.Table:
        anchor, ids, goals = ours["id"][k].as_py(), theirs["id"].to_numpy(), ours["positives"][k].as_py()
        ranges = [(-(-low * g["positive_score"] // 100), high * g["positive_score"] // 100) for g in goals]
        at = np.flatnonzero(~same & (ids != anchor) & (scores >= min(r[0] for r in ranges)) & (scores <= max(r[1] for r in ranges)))
        at = at[np.argsort(-scores[at], kind="stable")]
        falling = -scores[at]
        parts = [at[slice(*np.searchsorted(falling, [-most, 1 - least]))][:negatives] for least, most in ranges]
        sizes, at = [len(p) for p in parts], np.concatenate(parts)
        columns = {name: np.repeat(np.array([g[name] for g in goals], np.int64), sizes) for name in ("place", "positive_id", "positive_score")}
        return pa.table({"anchor_id": np.full(len(at), anchor), **columns, "negative_id": ids[at], "negative_score": scores[at]})

    near = _meet(rows, anchors, slots, held, closest, "anchor_id long, positive_id long, positive_score long", scale)
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives, "place")
    goals = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("place").cast("long").alias("place"), "positive_id", "positive_score")).alias("positives"))
    schema = "anchor_id long, place long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _meet(rows, anchors.join(goals, "id"), slots, held, in_range, schema, scale)
    found = _first(found, ["anchor_id", "place"], "negative_score", "negative_id", negatives, "rank")
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
