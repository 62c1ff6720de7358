"""Packing documents into training sequences of bounded length, in order.

Documents follow each other in ``doc_id`` order, and a sequence is a window of
that stream. Windows are chosen by dynamic programming over the places where
a cut is allowed: document ends cost nothing, sentence ends a little, and cuts
inside long sentences more; every token of padding costs one. The best earlier
cut for each place is the minimum over a sliding window of lengths, which a
monotone queue keeps at constant cost.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.base import read, slices
from tallyfold.llm.tokens import encoder, tokenizer_path

WINDOW = 4096
#: Cost of a cut, in tokens of padding: at a sentence end, and inside a sentence of over LONG_SENTENCE ids.
SENTENCE_CUT, INNER_CUT, LONG_SENTENCE = 1, 8, 64
#: Ids that are planned together; the last, open window moves on to the next plan.
PLAN_IDS = 1 << 17

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def cut_places(doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending positions where a window may end, from 0 to the last document end, and their costs."""
    places = np.union1d(np.union1d(doc_ends, sentence_ends), [0])
    gaps = np.diff(places)
    long = np.flatnonzero(gaps > LONG_SENTENCE)
    inner = [np.arange(places[k] + LONG_SENTENCE, places[k + 1], LONG_SENTENCE) for k in long]
    inner = np.concatenate(inner) if inner else np.zeros(0, np.int64)
    places = np.union1d(places, inner)
    costs = np.full(len(places), SENTENCE_CUT)
    costs[np.searchsorted(places, inner)] = INNER_CUT
    costs[np.searchsorted(places, doc_ends)] = 0
    costs[0] = 0
    return places, costs


def best_cuts(places: np.ndarray, costs: np.ndarray, window: int = WINDOW) -> list[int]:
    """Window ends with the least padding plus cut costs; the last window, up to the last place, may stay short for free."""
    at, cost = places.tolist(), costs.tolist()
    total, came = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int, int]] = deque([(0 + at[0], at[0], 0)])  # least cost so far plus position, first
    for j in range(1, len(at)):
        p = at[j]
        while queue[0][1] < p - window:
            queue.popleft()
        key, _, came[j] = queue[0]
        total[j] = key + window - p + cost[j]
        key = total[j] + p
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, p, j))
    last = range(int(np.searchsorted(places, at[-1] - window)), len(at) - 1)
    cuts, j = [at[-1]], min(last, key=total.__getitem__)
    while j:
        cuts.append(at[j])
        j = came[j]
    return cuts[::-1]


def powers(start: int, end: int) -> list[int]:
    """Ends of windows of falling powers of two that fill ``start`` to ``end`` without padding."""
    cuts = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        cuts.append(start)
    return cuts


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``window`` ids.

    Every document ends with the end id, so null and empty texts take one id.
    Equal ``doc_id`` values are ordered by text. The rest of each partition is
    split into powers of two, which need no padding.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        vocabulary = words.tokenizer.get_vocab()
        stops = np.zeros(max(vocabulary.values()) + 1, bool)
        stops[[i for t, i in vocabulary.items() if t.removesuffix("</w>").endswith((".", "!", "?"))]] = True
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, ids before, ids in all, ids left

        def plan(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, sequence
            ids = np.concatenate([x[3] for x in held])
            sizes = np.array([len(x[3]) for x in held])
            ends = np.cumsum(sizes)
            places, costs = cut_places(ends, np.flatnonzero(stops[ids]) + 1)
            cuts = best_cuts(places, costs, window)
            if last:
                cuts[-1:] = powers(cuts[-2] if len(cuts) > 1 else 0, int(ends[-1]))
            else:
                cuts.pop()
            cuts = np.array(cuts, np.int64)
            done = int(cuts[-1])
            bounds = np.union1d(np.union1d(ends[ends < done], cuts), [0])
            start, length = bounds[:-1], np.diff(bounds)
            doc, seq = np.searchsorted(ends, start, side="right"), np.searchsorted(cuts, start, side="right")
            before = np.array([x[1] for x in held])
            firsts = np.concatenate([[0], cuts])
            data = ids[:done].astype("<u4")
            offsets = pa.py_buffer((bounds * 4).astype(np.int32))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array([held[k][0] for k in doc], pa.int64()),
                    "start": start - (ends - sizes)[doc] + before[doc],
                    "length": length,
                    "ids": pa.Array.from_buffers(pa.binary(), len(start), [None, offsets, pa.py_buffer(data)]),
                    "doc_tokens": np.array([x[2] for x in held])[doc],
                    "sequence_id": sequence + seq,
                    "offset": start - firsts[seq],
                }
            )
            sequence += len(cuts)
            open_doc = int(np.searchsorted(ends, done, side="right"))
            rest = held[open_doc:]
            if rest:
                doc_id, first, total, left = rest[0]
                cut = done - int(ends[open_doc] - sizes[open_doc])
                rest[0] = (doc_id, first + cut, total, left[cut:])
            held = rest

        size = 0
        for batch in slices(batches, "text"):
            for doc_id, coded in zip(batch["doc_id"].to_pylist(), words.encode(batch["text"].to_pylist()), strict=True):
                ids = np.frombuffer(coded, words.dtype)
                held.append((doc_id, 0, len(ids), ids))
                size += len(ids)
                if size >= max(PLAN_IDS, 4 * window):
                    yield from plan(last=False)
                    size = sum(len(x[3]) for x in held)
        if held:
            yield from plan(last=True)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents and digest the ids of each piece."""
    return digest(pack(read(spark, sf_dir, "documents"), tokenizer_path()))


def digest(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
