"""Token ids of a corpus in compressed files that can be read from many places.

Ids are written in ascending ``doc_id`` order with one canonical Huffman code,
whose lengths come from the counts of all ids and are limited, so that one
lookup table decodes any code. A stored table has one row per block of whole
documents: the coded bits, and the bit offset of every ``STRIDE``-th id. Blocks
are decoded independently, and inside a block all offsets at once. The code
lengths lie beside the blocks in ``codes``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.io import fresh_path
from tallyfold.llm.base import read, slices
from tallyfold.llm.tokens import encoder, tokenizer_path

#: Ids after which a block of documents is closed, and ids between two stored bit offsets.
BLOCK_IDS, STRIDE = 1 << 18, 128

BLOCKS = "part int, first long, doc_ids array<bigint>, lengths array<int>, ids binary"
CODED = "part int, first long, doc_ids array<bigint>, lengths array<int>, bits binary, offsets binary"


def id_blocks(docs: DataFrame, path: str) -> DataFrame:
    """Blocks of documents in ascending ``doc_id`` (nulls first; equal ids by text) with their ids.

    ``part`` numbers the ordered partitions and ``first`` counts the ids before a block in its part.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, first = encoder(path), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            lengths = [len(x) // words.dtype.itemsize for x in held]
            ids = np.frombuffer(b"".join(held), words.dtype).astype("<u2" if words.dtype.itemsize == 2 else "<u4").tobytes()
            columns = [[part], [first], [doc_ids], [lengths], [ids]]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["part", "first", "doc_ids", "lengths", "ids"])

        for batch in slices(batches, "text"):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.encode(batch["text"].to_pylist()), strict=True):
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids) // words.dtype.itemsize
                if size >= BLOCK_IDS:
                    yield block()
                    first += size
                    doc_ids, held, size = [], [], 0
        if held:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, BLOCKS)


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for positive counts (package-merge)."""
    n = len(counts)
    if n <= 2:
        return np.ones(n, np.uint8)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    items, levels = leaves, []
    for _ in range(longest - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([leaves, pairs])
        by_weight = np.argsort(merged, kind="stable")
        levels.append(by_weight < n)
        items = merged[by_weight]
    lengths, chosen = np.zeros(n, np.uint8), 2 * n - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:chosen].sum())
        lengths[order[:own]] += 1
        chosen = 2 * (chosen - own)
    lengths[order[:chosen]] += 1
    return lengths


class Code:
    """A canonical Huffman code: ids sorted by length, then by value, get ascending codes."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        self.symbols, self.lengths = symbols[order].astype(np.uint32), lengths[order].astype(np.uint64)
        self.longest = int(self.lengths.max(initial=1))
        room = np.uint64(1) << (np.uint64(self.longest) - self.lengths)
        self.codes = (np.cumsum(room) - room) >> (np.uint64(self.longest) - self.lengths)
        self.room = room.astype(np.int64)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Coded bits in big-endian 32-bit words, and the bit offset of every STRIDE-th id."""
        size = int(self.symbols.max()) + 1
        length, code = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        length[self.symbols], code[self.symbols] = self.lengths, self.codes
        n, value = length[ids], code[ids]
        ends = np.cumsum(n)
        at = ends - n
        value <<= np.uint64(64) - (at & np.uint64(31)) - n
        word = (at >> np.uint64(5)).astype(np.int64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words = np.zeros(int(ends[-1] >> np.uint64(5)) + 3, np.uint64)
        words[word[first]] += np.add.reduceat(value >> np.uint64(32), first)
        words[word[first] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
        return words.astype(">u4").tobytes(), at[::STRIDE].astype("<u4").tobytes()

    def decode(self, bits: bytes, offsets: bytes, n: int) -> np.ndarray:
        """The n ids of a block, all stored offsets in step, one table lookup an id."""
        symbol, length = np.repeat(self.symbols, self.room), np.repeat(self.lengths.astype(np.int64), self.room)
        spare = (1 << self.longest) - len(symbol)
        symbol, length = np.pad(symbol, (0, spare)), np.pad(length, (0, spare), constant_values=1)
        words = np.frombuffer(bits, ">u4").astype(np.int64)
        pairs = ((words[:-1] << 31) | (words[1:] >> 1)).astype(np.int64)  # 63 bits from each word on
        at = np.frombuffer(offsets, "<u4").astype(np.int64)
        out = np.zeros((STRIDE, len(at)), np.uint32)
        last, mask = (len(pairs) - 1) * 32, (1 << self.longest) - 1
        for k in range(STRIDE):
            peek = (pairs[at >> 5] >> (63 - self.longest - (at & 31))) & mask
            out[k] = symbol[peek]
            at = np.minimum(at + length[peek], last)
        return out.T.reshape(-1)[:n]


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write the ids of every ``text`` of ``docs`` under the new folder ``path``.

    Null texts have the end id alone; an empty table gives a folder without blocks.
    """
    spark = docs.sparkSession
    staged = fresh_path(spark, "token-ids")
    id_blocks(docs, tokenizer).write.parquet(staged)
    blocks = spark.read.schema(BLOCKS).parquet(staged)
    dtype = encoder(tokenizer).dtype

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                n = np.bincount(np.frombuffer(ids.as_buffer(), dtype))
                total, n = (total, n) if len(total) >= len(n) else (n, total)
                total[: len(n)] += n
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": seen.astype(np.int64), "n": total[seen].astype(np.int64)})

    # One row per id of the vocabulary, whatever the size of the corpus.
    counts = blocks.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    symbols, weights = counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    longest = max(12, int(np.ceil(np.log2(max(2, len(symbols))))) + 2)
    lengths = code_lengths(weights, longest)
    rows = [(int(s), int(n)) for s, n in zip(symbols, lengths, strict=True)]
    spark.createDataFrame(rows, "id long, length int").coalesce(1).write.parquet(os.path.join(path, "codes"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(symbols, lengths)
        for batch in batches:
            coded = [code.encode(np.frombuffer(ids.as_buffer(), dtype)) for ids in batch["ids"]]
            names = ["part", "first", "doc_ids", "lengths"]
            arrays = [*(batch[c] for c in names), *(pa.array([x[k] for x in coded], pa.binary()) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays(arrays, [*names, "bits", "offsets"])

    blocks.mapInArrow(encode, CODED).write.option("compression", "none").parquet(os.path.join(path, "blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    codes = spark.read.parquet(os.path.join(path, "codes")).toPandas()
    symbols, lengths = codes["id"].to_numpy(np.int64), codes["length"].to_numpy(np.uint8)
    blocks = spark.read.schema(CODED).parquet(os.path.join(path, "blocks"))
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.select("part", before.alias("part_first"))  # one row per partition written

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(symbols, lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                n = np.array(batch["lengths"][k].as_py(), np.int64)
                ids = code.decode(batch["bits"][k].as_py(), batch["offsets"][k].as_py(), int(n.sum())).astype("<u4")
                ends = np.cumsum(n)
                start = ends - n + batch["start"][k].as_py()
                offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32))
                data = pa.Array.from_buffers(pa.binary(), len(n), [None, offsets, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch["doc_ids"][k].values, pa.array(start), pa.array(n), data], ["doc_id", "start", "n_tokens", "ids"])

    placed = blocks.join(F.broadcast(parts), "part").select("doc_ids", "lengths", "bits", "offsets", (F.col("first") + F.col("part_first")).alias("start"))
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of all documents, read the files back, and digest each document's ids."""
    path = fresh_path(spark, "tokens")
    write_tokens(read(spark, sf_dir, "documents"), path, tokenizer_path())
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
