"""Removing passages that an earlier document already has.

A byte goes if a 50-byte string that covers it also starts in a document with a
smaller id. Every 50-byte window has a marker: the least hash of the grams in
it. Windows side by side with one marker form a segment, and equal windows have
equal markers, so only segments with one marker need to meet.

Equal segments are settled by their least document, first inside each task and
then over all. What is left under a marker are different segments that may still
share some windows. Their shards' Burrows-Wheeler transforms are merged, which
lists every repeated window (see ``bwt``). Markers in very many segments are
split by window, so no task gathers more than a bounded share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.io import checkpointed
from tallyfold.llm.base import read, slices
from tallyfold.llm.bwt import Shard, repeated_strings

WINDOW, GRAM = 50, 20
#: Segments of one marker above which each window is looked up by itself.
COMMON = 5_000
#: Bytes of text for each bucket of markers, and segments that a task holds before it sends them.
BUCKET_BYTES, HELD = 8 << 20, 1 << 19
#: Signs of one shard, and those of the shards merged at once, which are more only where one marker has more.
SHARD_SIGNS, MERGED_SIGNS = 1 << 16, 1 << 18

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Fields of a segment: marker, hash of its bytes, row, document, first window, windows, and whether it is settled.
SEGMENT = {"marker": "<u8", "content": "<u8", "row": "<i8", "doc": "<i8", "start": "<u4", "windows": "<u4", "state": "u1"}
EACH = ["marker", "content", "start", "windows", "state"]
REPEATED, OPEN, SPLIT = 1, 0, 2
ZSTD = pa.Codec("zstd", compression_level=1)
PACKED = "bucket int, data binary"


def whole_text() -> Column:
    """The text of a document; null is empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


Segments = dict[str, np.ndarray]


def squeeze(raw: bytes) -> bytes:
    """Compressed bytes after their full length."""
    return len(raw).to_bytes(8, "little") + ZSTD.compress(raw, asbytes=True)


def expand(data: bytes) -> bytes:
    return ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def pack(rows: Segments) -> bytes:
    """Segments in row order, compressed with all first bytes of a field before all second ones.

    Row and document are stored once for each run of equal values. Repeated segments are
    never compared again, so they go without their hashes.
    """
    order = np.lexsort((rows["start"], rows["row"]))
    live = rows["state"] != REPEATED
    rows = rows | {c: np.where(live, rows[c], 0) for c in ("marker", "content")}
    row = rows["row"][order]
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.zeros(0, np.int64)
    runs = [np.diff(np.append(first, len(row))).astype("<i8"), row[first], rows["doc"][order[first]]]
    fields = [*runs, *(rows[c][order].astype(SEGMENT[c]) for c in EACH)]
    planes = [np.ascontiguousarray(f).view(np.uint8).reshape(len(f), -1).T.tobytes() for f in fields]
    raw = np.array([len(first), len(row)], "<i8").tobytes() + b"".join(planes)
    return squeeze(raw)


def unpack(parts: list[bytes]) -> Segments:
    """The segments of all parts."""
    out = {c: [] for c in SEGMENT}
    for part in parts:
        data = np.frombuffer(expand(part), np.uint8)
        runs, n = data[:16].view("<i8").tolist()
        at, fields = 16, []
        for size, kind in [(runs, "<i8")] * 3 + [(n, SEGMENT[c]) for c in EACH]:
            width = np.dtype(kind).itemsize
            fields.append(np.ascontiguousarray(data[at : at + size * width].reshape(width, size).T).view(kind).reshape(size))
            at += size * width
        out["row"].append(np.repeat(fields[1], fields[0]))
        out["doc"].append(np.repeat(fields[2], fields[0]))
        for c, field in zip(EACH, fields[3:], strict=True):
            out[c].append(field)
    return {c: np.concatenate(v) if v else np.zeros(0, SEGMENT[c]) for c, v in out.items()}


def take(rows: Segments, which: np.ndarray) -> Segments:
    return {c: v[which] for c, v in rows.items()}


def joined(parts: list[Segments]) -> Segments:
    """The segments of all ``parts``, which are emptied field by field, so that no more than one is held twice."""
    return {c: np.concatenate([part.pop(c) for part in parts]) for c in SEGMENT}


def deal(rows: Segments, bucket: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One packed row for each bucket."""
    order = np.argsort(bucket, kind="stable")
    numbers, first = np.unique(bucket[order], return_index=True)
    data = [pack(take(rows, part)) for part in np.split(order, first[1:])] if len(order) else []
    for k in range(0, len(data), 64):
        yield pa.RecordBatch.from_arrays([pa.array(numbers[k : k + 64], pa.int32()), pa.array(data[k : k + 64], pa.binary())], ["bucket", "data"])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rising powers of an odd number, and their inverses."""
    return np.cumprod(np.full(size, _MIX, np.uint64)), np.cumprod(np.full(size, np.uint64(pow(int(_MIX), -1, 2**64)), np.uint64))


def segments(texts: list[bytes], rows: np.ndarray, docs: np.ndarray) -> Segments:
    """The segments of all texts of at least WINDOW bytes."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = b"".join(texts) + bytes(WINDOW)
    n = len(data) - WINDOW
    eight = np.ndarray(n + WINDOW - 7, "<u8", data, strides=(1,))
    grams = mixed(mixed(mixed(eight[:-GRAM].copy()) + eight[8 : 8 - GRAM]) + eight[GRAM - 8 : -8])[: n + 1]
    least, span = grams, 1
    width = WINDOW - GRAM + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - width + span], least[width - span :])
    firsts = np.cumsum(sizes) - sizes
    long = np.flatnonzero(sizes >= WINDOW)
    if not len(long):
        return {c: np.zeros(0, t) for c, t in SEGMENT.items()}
    change = np.zeros(n + 1, bool)
    change[1 : len(least)] = least[1:] != least[:-1]
    change[firsts[long]] = True
    ends = firsts[long] + sizes[long] - WINDOW + 1
    change[ends] = True  # from here on windows would leave the text
    at = np.flatnonzero(change)
    text = np.searchsorted(firsts, at, side="right") - 1
    stop = np.append(at[1:], n)
    inside = (sizes[text] >= WINDOW) & (at < firsts[text] + sizes[text] - WINDOW + 1)
    at, stop, text = at[inside], stop[inside], text[inside]
    # Hash of a segment: its gram hashes times rising powers of an odd number, so that a difference of sums gives any part.
    power, inverse = powers(1 << max(19, n.bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams[:n] * power[:n])])
    content = mixed((sums[np.minimum(stop + width - 1, n)] - sums[at]) * inverse[at] + (stop - at).astype(np.uint64))
    # Least hashes are all small, so their first bits alone would be the same for many different grams.
    marker = mixed(least[at]) >> np.uint64(24)
    return {"marker": marker, "content": content >> np.uint64(16), "row": rows[text], "doc": docs[text], "start": (at - firsts[text]).astype(np.uint32), "windows": (stop - at).astype(np.uint32), "state": np.zeros(len(at), np.uint8)}


def settle(rows: Segments) -> Segments:
    """Mark segments whose equal has a smaller document as repeated; ``rows`` is emptied on the way."""
    order = np.lexsort((rows["doc"], rows["content"], rows["marker"]))
    rows = {c: rows.pop(c)[order] for c in SEGMENT}
    new = np.ones(len(order), bool)
    new[1:] = (rows["marker"][1:] != rows["marker"][:-1]) | (rows["content"][1:] != rows["content"][:-1])
    first = np.flatnonzero(new)
    least = np.repeat(rows["doc"][first], np.diff(np.append(first, len(order)))) if len(order) else rows["doc"]
    rows["state"] = np.where((rows["state"] == REPEATED) | (rows["doc"] > least), REPEATED, rows["state"]).astype(np.uint8)
    return rows


def shared_windows(strings: list[bytes], rows: Segments) -> Segments:
    """Single windows of different segments that also occur under a smaller document."""
    lengths = np.array([len(s) for s in strings], np.int64)
    shards, bounds, first = [], np.cumsum(lengths + 1), 0
    while first < len(strings):
        end = max(first + 1, int(np.searchsorted(bounds, (bounds[first - 1] if first else 0) + SHARD_SIGNS)))
        shards.append(Shard(np.frombuffer(b"".join(strings[first:end]), np.uint8), lengths[first:end]))
        first = end
    owner = np.repeat(np.unique(rows["doc"], return_inverse=True)[1].astype(np.int32), lengths + 1)
    places, block = repeated_strings(shards, WINDOW, owner)
    string = np.repeat(np.arange(len(strings), dtype=np.int32), lengths + 1)[places]
    offset = places - (bounds - lengths - 1)[string]
    doc = rows["doc"][string]
    first = np.flatnonzero(np.diff(block, prepend=-1))
    least = np.repeat(np.minimum.reduceat(doc, first), np.diff(np.append(first, len(block)))) if len(first) else doc
    hit = doc > least
    out = take(rows, string[hit])
    out["start"] = out["start"] + offset[hit]
    out["windows"], out["state"] = np.ones(hit.sum(), np.uint32), np.full(hit.sum(), REPEATED, np.uint8)
    return out


def _by_bucket(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    """Rows of each bucket, which come one after another."""
    now, held = None, []
    for batch in batches:
        for bucket, *values in zip(batch["bucket"].to_pylist(), *(batch[c].to_pylist() for c in columns), strict=True):
            if bucket != now and held:
                yield tuple(zip(*held, strict=True))
                held = []
            now = bucket
            held.append(values)
    if held:
        yield tuple(zip(*held, strict=True))


def together(rows: DataFrame, buckets: int) -> DataFrame:
    """Rows dealt out by bucket, those of one bucket one after another.

    The number of a bucket is that of its task, so up to 20,000 buckets no task reads two of them.
    """
    return rows.repartitionById(min(buckets, 20_000), "bucket").sortWithinPartitions("bucket")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``_row, spans``: for rows with repeated passages, pairs of first byte and end as little-endian 32-bit integers.

    ``docs`` has ``doc_id, text`` and ``_row``, a number that depends on both.
    """
    rows = docs.select(F.col("_row").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"), whole_text().alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES) + 8

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Segments] = []
        count = 0

        def send() -> Iterator[pa.RecordBatch]:
            every = settle(joined(held))
            key = np.where(every["state"] == REPEATED, mixed(every["row"].astype(np.uint64)), every["marker"])
            yield from deal(every, (mixed(key) % np.uint64(buckets)).astype(np.int32))

        for batch in slices(batches, "text", 1 << 18):
            texts = [t.encode("utf-8", "surrogatepass") for t in batch["text"].to_pylist()]
            held.append(segments(texts, batch["row"].to_numpy(), batch["doc"].to_numpy()))
            count += len(held[-1]["row"])
            if count >= HELD:
                yield from send()
                held, count = [], 0
        if held:
            yield from send()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (parts,) in _by_bucket(batches, ["data"]):
            every = unpack(list(parts))
            done = every["state"] == REPEATED
            live = settle(take(every, ~done))
            marker, state = live["marker"], live["state"]
            new = np.flatnonzero(np.diff(marker, prepend=~marker[:1]) != 0)
            size = np.diff(np.append(new, len(marker)))
            open_ = state == OPEN
            if len(new):
                # Under one marker, segments left open differ, or belong to one document.
                least, most = np.minimum.reduceat(live["doc"], new), np.maximum.reduceat(np.where(open_, live["doc"], np.iinfo(np.int64).min), new)
                shared = np.repeat(most > least, size)
                common = np.repeat(np.add.reduceat(open_.astype(np.int64), new) > COMMON, size)
                live["state"] = np.where(open_ & common, SPLIT, state).astype(np.uint8)
                live = take(live, ~open_ | shared)
            live["content"] = np.zeros_like(live["content"])  # from here on only bytes are compared
            out = {c: np.concatenate([every[c][done], live[c]]) for c in SEGMENT}
            yield from deal(out, (mixed(out["row"].astype(np.uint64)) % np.uint64(buckets)).astype(np.int32))

    def by_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merged spans of each row, and its open segments."""
        for (parts,) in _by_bucket(batches, ["data"]):
            every = unpack(list(parts))
            every = take(every, np.lexsort((every["start"], every["row"])))
            rows_, first = np.unique(every["row"], return_index=True)
            spans, opened = [], []
            for a, b in zip(first, np.append(first[1:], len(every["row"])), strict=True):
                done = every["state"][a:b] == REPEATED
                start = every["start"][a:b][done].astype(np.int64)
                end = np.maximum.accumulate(start + every["windows"][a:b][done] + WINDOW - 1)
                new = np.flatnonzero(np.append(True, start[1:] > end[:-1])) if len(start) else np.zeros(0, np.int64)
                last = np.append(new[1:], len(start)) - 1 if len(start) else new
                spans.append(np.stack([start[new], end[last]], 1).astype("<u4").tobytes())
                opened.append(pack({c: every[c][a:b][~done] for c in SEGMENT}) if not done.all() else None)
            for k in range(0, len(rows_), 1024):
                part = slice(k, k + 1024)
                yield pa.RecordBatch.from_arrays([pa.array(rows_[part]), pa.array(spans[part], pa.binary()), pa.array(opened[part], pa.binary())], ["row", "spans", "opened"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of open segments, dealt by marker; those of common markers window by window, dealt by content."""
        for batch in slices(batches, "text", 4 << 20):
            rows_, found = [], []
            for text, opened in zip(batch["text"].to_pylist(), batch["opened"].to_pylist(), strict=True):
                data, own = text.encode("utf-8", "surrogatepass"), unpack([opened])
                split = np.where(own["state"] == SPLIT, own["windows"], 1).astype(np.int64)
                which = np.repeat(np.arange(len(split)), split)
                shift = np.arange(len(which)) - np.repeat(np.cumsum(split) - split, split)
                own = take(own, which)
                own["start"] = own["start"] + shift.astype(np.uint32)
                own["windows"] = np.where(own["state"] == SPLIT, 1, own["windows"]).astype(np.uint32)
                found += [data[a : a + n + WINDOW - 1] for a, n in zip(own["start"].tolist(), own["windows"].tolist(), strict=True)]
                rows_.append(own)
            every = {c: np.concatenate([r[c] for r in rows_]) for c in SEGMENT}
            split = np.flatnonzero(every["state"] == SPLIT)
            every["marker"] = every["marker"].copy()
            every["marker"][split] = [int.from_bytes(hashlib.blake2b(found[k], digest_size=8).digest(), "little") for k in split]
            every["content"] = every["marker"]
            once = settle(take(every, split))  # equal windows of a common marker: the least document stands for all here
            repeated = take(once, once["state"] == REPEATED)
            alive = np.ones(len(found), bool)
            if len(split):
                order = np.lexsort((every["doc"][split], every["content"][split], every["marker"][split]))
                alive[split[order[once["state"] == REPEATED]]] = False
            bucket = (mixed(every["marker"]) % np.uint64(buckets)).astype(np.int32)
            for b in np.unique(bucket[alive]):
                own = np.flatnonzero(alive & (bucket == b))
                own = own[np.lexsort((every["start"][own], every["row"][own]))]  # as pack() puts them
                yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), pa.array([pack(take(every, own))], pa.binary()), pa.array([squeeze(b"".join(found[k] for k in own))], pa.binary())], ["bucket", "data", "bytes"])
            if len(repeated["row"]):
                b = int(mixed(repeated["row"][:1].astype(np.uint64))[0] % np.uint64(buckets))
                yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), pa.array([pack(repeated)], pa.binary()), pa.array([b""], pa.binary())], ["bucket", "data", "bytes"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts, data in _by_bucket(batches, ["data", "bytes"]):
            live = [k for k, d in enumerate(data) if d]
            out = [unpack([p for p, d in zip(parts, data, strict=True) if not d])]
            if live:
                rows_, joined = unpack([parts[k] for k in live]), b"".join(expand(data[k]) for k in live)
                size = rows_["windows"].astype(np.int64) + WINDOW - 1
                start = np.cumsum(size) - size
                order = np.argsort(rows_["marker"], kind="stable")
                marker, signs = rows_["marker"][order], np.cumsum(size[order] + 1)
                first = 0
                while first < len(order):  # a merge takes whole markers
                    last = int(np.searchsorted(signs, (signs[first - 1] if first else 0) + MERGED_SIGNS))
                    end = int(np.searchsorted(marker, marker[min(last, len(order) - 1)], side="right"))
                    own = order[first:end]
                    out.append(shared_windows([joined[a : a + n] for a, n in zip(start[own].tolist(), size[own].tolist(), strict=True)], take(rows_, own)))
                    first = end
            every = {c: np.concatenate([o[c] for o in out]) for c in SEGMENT}
            yield from deal(every, (mixed(every["row"].astype(np.uint64)) % np.uint64(buckets)).astype(np.int32))

    schema = "row long, spans binary, opened binary"
    compared = together(rows.mapInArrow(cut, PACKED), buckets).mapInArrow(compare, PACKED)
    settled = checkpointed(together(compared, buckets).mapInArrow(by_row, schema))
    opened = settled.where("opened is not null").select(F.col("row").alias("_row"), "opened")
    # All columns of the documents go along, so that Spark shuffles them once for this join and the caller's.
    found = docs.join(opened, "_row").select(*docs.columns, "opened").mapInArrow(strings, "bucket int, data binary, bytes binary")
    windows = together(found, buckets).mapInArrow(merge, PACKED)
    late = together(windows, buckets).mapInArrow(by_row, schema)
    spans = settled.select("row", "spans").unionByName(late.select("row", "spans"))
    return spans.where(F.octet_length("spans") > 0).groupBy(F.col("row").alias("_row")).agg(F.collect_list("spans").alias("_spans"))


def without_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Add ``kept`` (remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` to every document.

    Null texts are empty. Null ids come before all others; rows that repeat an id never remove
    anything from each other. Columns of ``docs`` with these names are replaced. With
    ``whole_characters``, characters that lose a byte go whole, so that ``kept`` stays valid text.
    """
    added = "kept binary, n_bytes long, n_removed long, n_spans long"
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    numbered = docs.withColumn("_row", F.xxhash64(F.lit(1), "doc_id", whole_text()))
    spans = repeated_spans(numbered)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept, counts = [], []
            for value, found in zip(batch["text"].to_pylist(), batch["_spans"].to_pylist(), strict=True):
                data = (value or "").encode("utf-8", "surrogatepass")
                pairs = np.frombuffer(b"".join(found or ()), "<u4").reshape(-1, 2)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, pairs[:, 0], 1)
                np.add.at(change, pairs[:, 1], -1)
                gone = np.cumsum(change)[:-1] > 0
                if whole_characters and len(pairs):
                    first = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
                    gone = np.repeat(np.maximum.reduceat(gone, first), np.diff(np.append(first, len(data))))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if len(pairs) else data)
                counts.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
            new = [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts, strict=True))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *new], [*batch.schema.names[:-2], "kept", "n_bytes", "n_removed", "n_spans"])

    placed = numbered.join(spans, "_row", "left")
    schema = docs.withColumns({c.split()[0]: F.lit(None).cast(c.split()[1]) for c in added.split(", ")}).schema
    return placed.select(*docs.columns, "_row", "_spans").mapInArrow(cut, schema)


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents have."""
    found = without_repeats(read(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
