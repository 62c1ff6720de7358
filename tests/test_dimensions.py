"""Loads of categories, currencies, accounts and tags: one commit for all tables, and what reports see after it."""

from __future__ import annotations

import shutil
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from tallyfold.io import committed_tables, read_committed, table
from tallyfold.operators.compare import differing_rows
from tallyfold.plans import dimensions


@pytest.fixture
def landed(small_dir, tmp_path) -> Path:
    """A copy of the landed tables under a new name, so that no earlier test has loaded them."""
    folder = shutil.copytree(small_dir, tmp_path / "landed")
    folder.chmod(0o755)  # the copy of a read-only folder is read-only too
    return folder


def state(spark, landed):
    return {name: sorted(map(str, dimensions.current_table(spark, str(landed), name).collect())) for name in dimensions.OBJECT_TYPES}


def test_a_stopped_load_leaves_the_old_state(spark, landed, monkeypatch):
    before, write, count = state(spark, landed), DataFrameWriter.parquet, []

    def stops(self, path, *args, **kwargs):
        if "/tables/" in path:
            count.append(path)
            if len(count) == 3:
                raise RuntimeError("stopped between two tables")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stops)
    with pytest.raises(RuntimeError, match="between two tables"):
        dimensions.ledger_dimension_load(spark, str(landed))
    assert state(spark, landed) == before
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    first = sorted(map(str, dimensions.ledger_dimension_load(spark, str(landed)).collect()))
    after = state(spark, landed)
    assert after != before

    root = dimensions._root(spark, str(landed))
    log = read_committed(spark, root, "ledger_change")
    revisions = log.count()
    assert revisions == log.select("revision_id").distinct().count() > 0
    assert committed_tables(spark, root)[0] == log.agg(F.max("revision_id")).first()[0]
    assert sorted(map(str, dimensions.ledger_dimension_load(spark, str(landed)).collect())) == first
    assert read_committed(spark, root, "ledger_change").count() == revisions and state(spark, landed) == after


def test_differing_rows_tell_nulls_apart(spark):
    schema = "id int, a string, b string"
    left = spark.createDataFrame([(1, None, "x"), (2, "x", "x"), (3, "same", None), (4, "Á", "b"), (6, None, None)], schema)
    right = spark.createDataFrame([(1, "x", None), (2, "x", "x"), (2, "x", "x"), (3, "same", None), (4, "á", "c"), (5, None, None)], schema)
    found = {r.id: (r.only, r.fields) for r in differing_rows(left, right, ["id"], ["a", "b"]).collect()}
    assert found == {1: (None, ["a", "b"]), 4: (None, ["a", "b"]), 5: ("right", []), 6: ("left", [])}
