"""Streams resume from their checkpoint as more files land and end like the batch load."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow.parquet as pq

from tallyfold.operators import cpi as cpi_ops
from tallyfold.operators import diary as d
from tallyfold.schemas import CPI_POINT, DIARY_ENTRY
from tallyfold.streaming import jobs as streams


def _halves(src: Path, name: str, key: str):
    """One landed table split in two by fetch time, as two arrivals."""
    t = pq.read_table(src / f"{name}.parquet").to_pandas()
    cut = sorted(t[key].unique())[len(t[key].unique()) // 2]
    return t[t[key] < cut], t[t[key] >= cut]


def _land(part, folder: Path, name: str, i: int) -> str:
    p = folder / f"{name}-{i}.parquet"
    part.to_parquet(p, index=False)
    return str(p)


def test_cpi_stream_resumes_after_a_second_arrival(spark, data_root):
    src = data_root / "sf0.001"
    folder = Path(tempfile.mkdtemp(prefix="landing-"))
    first, second = _halves(src, "cpi_point", "fetched_at")
    a = _land(first, folder, "cpi_point", 0)
    streams.stream_cpi_upsert(spark, str(folder))
    b = _land(second, folder, "cpi_point", 1)
    got = streams.stream_cpi_upsert(spark, str(folder))
    want = cpi_ops.load_index(spark.read.schema(CPI_POINT).parquet(a, b))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_diary_stream_resumes_after_a_second_arrival(spark, data_root):
    src = data_root / "sf0.001"
    folder = Path(tempfile.mkdtemp(prefix="landing-"))
    first, second = _halves(src, "diary_entry", "fetched_at")
    a = _land(first, folder, "diary_entry", 0)
    streams.stream_diary_upsert(spark, str(folder))
    b = _land(second, folder, "diary_entry", 1)
    got = {(r.poll_name, r.poll_id, r.user_id): (r.poll_ts, r.answers) for r in streams.stream_diary_upsert(spark, str(folder)).collect()}
    merged = d.merge_fetches(spark.read.schema(DIARY_ENTRY).parquet(a, b))
    want = {(r.poll_name, r.poll_id, r.user_id): (r.poll_ts, r.answers) for r in merged.collect()}
    assert got == want
