"""Each stage from documents to training sequences, on made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, n_chars int, score string, kept string, n_words string, items string, copies string, row string"
OWN = ("its score", "its kept", "its words", "its items", "its copies", "its row")


def prose(seed: int, n: int) -> str:
    """Made-up words in a fixed random order."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghilmnorstu", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """A folder with the tables that stages read beside the documents."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, k % 2, 0) for k in range(100, 140)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [("long", prose(900, 30)), ("word", "common"), ("none", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, t, None if t is None else len(t), *OWN) for i, t in rows], SCHEMA).repartition(3)


def texts(found) -> list[tuple]:
    """Ids and texts of a stage's result, whose other columns must be the documents' own."""
    assert found.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = found.collect()
    assert all(tuple(r)[3:] == OWN and r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_rejected_documents_go(spark, folder):
    good = [(k, prose(k, 80).capitalize() + ".") for k in range(101, 140, 2)]
    junk = [(k, "$$ 1 || 22 >> " * 20) for k in range(100, 140, 2)]
    found = texts(pipeline.keep_good_quality(spark, frame(spark, [*good, *junk, good[0], (None, good[1][1])]), folder))
    assert found == sorted([*good, good[0], (None, good[1][1])], key=str)


def test_one_document_of_each_group_stays(spark, folder):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    near = a + " more"
    rows = [(5, a), (4, near), (9, a), (4, near), (None, b), (None, b), (None, a), (7, c), (7, "other text"), (8, None), (3, ""), (None, "alone")]
    found = texts(pipeline.keep_one_of_each_group(spark, frame(spark, rows), folder))
    assert found == sorted([(4, near), (None, b), (7, c), (7, "other text"), (3, ""), (None, "alone")], key=str)


def test_passages_of_earlier_documents_are_cut(spark, folder):
    shared, a, b = prose(4, 40), prose(5, 20), prose(6, 20)
    rows = [(1, f"{a}\n{shared}"), (2, f"{shared}|{b}"), (3, shared), (4, None), (5, ""), (6, "é" * 10)]
    found = texts(pipeline.drop_repeated_passages(spark, frame(spark, rows), folder))
    assert found == sorted([(1, f"{a}\n{shared}"), (2, f"|{b}"), (3, ""), (4, None), (5, ""), (6, "é" * 10)], key=str)


def test_documents_with_benchmark_passages_go(spark, folder):
    words = prose(900, 30).split()
    ten, nine = " ".join(words[5:15]), " ".join(words[5:14])
    clean = [(1, f"{prose(7, 30)} {nine}"), (2, f"a common word {prose(8, 5)}"), (3, None), (4, ""), (4, "")]
    rows = [*clean, (5, f"{prose(9, 3000)} {ten.upper()}, {prose(10, 9)}"), (6, "Common"), (None, ten)]
    assert texts(pipeline.drop_contaminated(spark, frame(spark, rows), folder)) == sorted(clean, key=str)


def test_all_documents_are_packed(spark, folder):
    rows = [(1, prose(11, 5000)), (2, None), (3, ""), (3, ""), (None, "x")]
    found = pipeline.pack_sequences(spark, frame(spark, rows), folder).collect()
    whole = {r.doc_id: r.doc_tokens for r in found}
    assert set(whole) == {1, 2, 3, None} and whole[2] == whole[3] == 1 and max(r.length for r in found) <= 4096
    assert sum(r.length for r in found if r.doc_id == 1) == whole[1]


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES])
def test_stages_without_documents(spark, folder, stage):
    assert stage(spark, frame(spark, []), folder).count() == 0
