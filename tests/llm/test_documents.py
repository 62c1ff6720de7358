"""Document operators against plain Python on small tables with odd rows."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyfold.llm import decontamination, near_duplicates, packing, quality, repeated_passages, sharding, token_files
from tallyfold.llm.tokens import encoder, tokenizer_path

SCHEMA = "doc_id long, text string, source string, kept string, shard string"


def invented_texts() -> list[tuple]:
    """Made-up documents: nulls, empty and long texts, copies, near copies, a shared passage and repeated rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgéü", k=rng.randint(2, 7))) for _ in range(900)]

    def prose(n: int) -> list[str]:
        return [w.capitalize() + "." if rng.random() < 0.05 else w for w in rng.choices(words, k=n)]

    line, base = " ".join(prose(14)), prose(200)
    texts = [None, "", "", " \n ", "one", "one two", "Ünï!", " ".join(prose(9000))]
    for k in range(25):
        near = list(base)
        near[rng.randrange(200)] = f"edit{k}"
        texts += [" ".join(near), " ".join(prose(30)) + "\n" + line + "\n" + " ".join(prose(20))]
    texts += [" ".join(base)] * 4
    rows = [(k, t, "s", "old", "old") for k, t in enumerate(texts)]
    return [*rows, rows[9], rows[9], (11, "another text under a repeated id", None, None, None), (None, texts[10], "s", None, None)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def removed(rows: list[tuple], width: int = 50) -> list[tuple]:
    """Which bytes go, window by window."""
    texts = [(-1 if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    first: dict[bytes, int] = {}
    for doc, data in texts:
        for k in range(len(data) - width + 1):
            first[data[k : k + width]] = min(doc, first.get(data[k : k + width], doc))
    out = []
    for doc, data in texts:
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - width + 1):
            if first[data[k : k + width]] < doc:
                gone[k : k + width] = True
        out.append((doc, bytes(np.frombuffer(data, np.uint8)[~gone]), int(gone.sum())))
    return sorted(out)


@pytest.mark.parametrize("common", [repeated_passages.COMMON, 3])
def test_repeated_passages_match_a_window_by_window_search(docs, rows, common, monkeypatch):
    monkeypatch.setattr(repeated_passages, "COMMON", common)  # 3: markers are split by window
    found = repeated_passages.without_repeats(docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.kept), r.n_removed) for r in found) == removed(rows)


def test_no_task_gathers_two_buckets_of_segments(spark):
    dealt = repeated_passages.together(spark.range(400).selectExpr("int(id % 80) AS bucket"), 80)
    tasks = dealt.selectExpr("bucket", "spark_partition_id() AS task").distinct().collect()
    assert len(tasks) == len({r.task for r in tasks}) == 80


def test_whole_characters_leave_valid_text(docs):
    for r in repeated_passages.without_repeats(docs, whole_characters=True).collect():
        bytes(r.kept).decode()


def test_near_duplicates_match_all_pairs(docs, rows):
    def grams(text: str | None) -> set:
        w = (text or "").split()
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets, n = [grams(r[1]) for r in rows], len(rows)
    near = [[i != j and ((rows[i][1] or "") == (rows[j][1] or "") or bool(sets[i]) and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])) for j in range(n)] for i in range(n)]
    group = list(range(n))
    for _ in range(n):
        group = [min(group[j] for j in range(n) if near[i][j] or i == j) for i in range(n)]
    least = {g: min((rows[i][0] for i in range(n) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = sorted((str(rows[i][0]), str(least[group[i]]), sum(near[i])) for i in range(n))
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in found) == expected


def test_large_buckets_are_split_without_losing_links(docs, monkeypatch):
    whole = sorted(map(str, near_duplicates.near_duplicate_classes(docs).collect()))
    monkeypatch.setattr(near_duplicates, "SPLIT", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    assert sorted(map(str, near_duplicates.near_duplicate_classes(docs).collect())) == whole


def test_different_passages_rarely_have_one_marker():
    text = np.random.default_rng(3).integers(97, 123, 4_000_000).astype(np.uint8).tobytes()  # made-up letters without repeats
    found = repeated_passages.segments([text], np.zeros(1, np.int64), np.zeros(1, np.int64))
    assert len(found["marker"]) > 200_000
    assert len(np.unique(found["marker"])) > len(found["marker"]) - 5


def test_two_blocks_of_a_large_bucket_are_compared_in_little_memory():
    n, rng = 3_000, np.random.default_rng(1)
    common = np.arange(40, dtype=np.uint64)
    sets = [np.append(common, rng.integers(100, 2**62, 2).astype(np.uint64)).tobytes() for _ in range(n)]
    columns = {"key": [5] * n, "part": [1] * n, "text_id": [str(k) for k in range(n)], "copies": [1] * n, "side": [k % 2 + 1 for k in range(n)], "grams": sets, "keys": [[5]] * n}
    rows = pa.RecordBatch.from_pydict(columns)
    tracemalloc.start()
    found = [r for b in near_duplicates._compare(iter([rows])) for r in b.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == n and {r["links"] for r in found} == {n // 2} and len({r["root"] for r in found}) == 1
    assert peak < 60e6


def test_few_edges_are_stored_in_few_files(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = near_duplicates.components(spark.createDataFrame([(k, k + 1) for k in range(20)] + [(40, 41)], "a long, b long"))
        assert {(r.node, r.root) for r in found.collect()} == {(k, 0) for k in range(1, 21)} | {(41, 40)}
        assert found.rdd.getNumPartitions() < 10
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_large_buckets_keep_texts_with_a_single_gram(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SPLIT", 5)
    texts = ["again " * n for n in range(5, 15)] + ["two" + " " * n + "words" for n in range(1, 11)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in found} == {(k, k // 10 * 10, 9) for k in range(20)}


def test_capitals_with_marks_have_the_ids_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    # Made-up words with marks that compose with the small letter only, with both, and with neither.
    texts = ["Plain H\u0331ava, T\u0308 W\u030a and J\u030c. HERE", "j\u030c h\u0331ava", "E\u0301T\u00c9 A\u0308 Q\u0301", "J\u030c J\u030cA <|x|> J\u030c"]
    ids = [np.frombuffer(x, encoder(tokenizer_path()).dtype).tolist() for x in encoder(tokenizer_path()).encode(texts)]
    assert ids == [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]


def test_every_letter_before_signs_has_the_ids_of_the_tokenizer():
    tokenizer, words = Tokenizer.from_file(tokenizer_path()), encoder(tokenizer_path())
    letters = [chr(c) for c in range(0x80, 0x30000) if chr(c).isalpha() and not 0x3400 < c < 0xD7A4 and c < 0x20000]
    rng = random.Random(7)
    texts = ["İSTANBUL BELEDİYESİ, ANKARA VALİSİ."]
    texts += [" ".join(f"a{x}{rng.choice('.,!?;:#$%&*|()[]{}-_/+=')}" for x in letters[k : k + 500]) for k in range(0, len(letters), 500)]
    for text, ids in zip(texts, words.encode(texts), strict=True):
        assert np.frombuffer(ids, words.dtype).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2], text


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    token_files.write_tokens(docs, str(tmp_path / "ids"), tokenizer_path())
    found = sorted(token_files.read_tokens(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    expected = [tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in ordered]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == expected
    assert [r.start for r in found] == np.cumsum([0, *map(len, expected[:-1])]).tolist()


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21])
    assert (counts * token_files.code_lengths(counts, 7)).sum() == 132  # as an unlimited Huffman code
    limited = token_files.code_lengths(counts, 4)
    assert limited.max() == 4 and (0.5 ** limited.astype(float)).sum() == 1


def test_packing_keeps_every_id_once(docs, rows):
    found = packing.pack(docs, tokenizer_path(), window=1024).toPandas()
    length = found.groupby("sequence_id")["length"].sum()
    assert length.max() <= 1024
    ordered = found.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    whole = sorted(zlib.crc32(np.array(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2], "<u4").tobytes()) for r in rows if r[0] is not None and r[0] not in (9, 11))
    alone = found[found["doc_id"].notna() & ~found["doc_id"].isin([9, 11])].sort_values("start").groupby("doc_id")["ids"].agg(lambda x: zlib.crc32(b"".join(map(bytes, x))))
    assert sorted(alone) == whole
    padding = sum(1024 - n for n in length if n & (n - 1))
    assert padding < 0.05 * length.sum()


def test_passages_of_a_benchmark(spark, docs, rows, monkeypatch):
    long = rows[7][1].split()
    items = [(1, " ".join(long[50:80]).upper()), (1, " ".join(long[50:80]).upper()), (2, "one"), (3, None), (4, "!?"), (None, " ".join(long[300:310])), (10, " ".join(long[400:409] + ["other"]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = decontamination.words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add("" if item is None else str(item))
    expected = []
    for r in rows:
        w, hit, names = decontamination.words(r[1]), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names |= windows[tuple(w[k : k + size])]
        expected.append((str(r[0]), len(w), len(hit), sorted(names)))
    for block in (decontamination.BLOCK_BYTES, 200):  # the second needs several passes
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        found = decontamination.find_passages(docs, benchmark).withColumn("n_hit", decontamination.hit_words()).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in found) == sorted(expected)


def test_one_more_shard_moves_few_rows(spark):
    keys = spark.range(5000).withColumnRenamed("id", "doc_id")
    old, new = ({r.doc_id: r.shard for r in sharding.bounded_ring(keys, "doc_id", n).collect()} for n in (16, 17))
    moved = [k for k in old if old[k] != new[k]]
    assert len(moved) < 0.12 * len(old) and sum(new[k] == 16 for k in moved) > 0.5 * len(moved)


def test_shards_differ_by_one_row_and_slots_have_no_gaps(docs, rows):
    found = sharding.bounded_ring(docs, "doc_id", 7).toPandas()
    sizes = found.groupby("shard")["slot"].agg(["count", "max", "nunique"])
    assert len(found) == len(rows) and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()


def test_quality_scores_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    found = quality.scored_documents(spark, folder).where("held_out").toPandas()
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    both = found.merge(labels, on="doc_id")
    assert (both["predicted"] == both["quality"]).mean() > 0.95
    assert found["score"].between(0, 1).all()


def test_empty_tables_and_missing_labels(spark, docs):
    none = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert repeated_passages.without_repeats(none).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert packing.pack(none, tokenizer_path()).count() == 0
    assert sharding.bounded_ring(none, "doc_id", 4).count() == 0
    assert decontamination.find_passages(docs, benchmark).where("size(hit_runs) > 0").count() == 0
    assert quality.score_quality(docs, quality.fit_quality(docs, labels)).where("score != 0.5").count() == 0
