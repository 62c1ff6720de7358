"""Landed-form readers: seed files, snapshots and price-index responses round-trip."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path

import pandas as pd

from tallyfold.operators import mutations as mu
from tallyfold.schemas import CATEGORY_GROUP_MAP, CPI_CODE
from tallyfold.sources.feeds import index_flatten
from tallyfold.sources.seeds import entity_snapshot, seed_csv


def test_seed_csv_keeps_codes_as_text(spark, small_dir):
    codes = pd.read_parquet(f"{small_dir}/cpi_code.parquet")
    folder = Path(tempfile.mkdtemp(prefix="seed-"))
    codes.to_csv(folder / "codes.csv", index=False)
    got = seed_csv(spark, str(folder / "codes.csv"), CPI_CODE).toPandas()
    assert sorted(map(tuple, got.astype(str).values)) == sorted(map(tuple, codes.astype(str).values))
    assert "0000" in set(got.code)


def test_seed_csv_reads_quoted_commas(spark):
    folder = Path(tempfile.mkdtemp(prefix="seed-"))
    (folder / "groups.csv").write_text('name,category_group\n"Cafe, bars",Food\nКорм,Family\n', encoding="utf-8")
    got = sorted(tuple(r) for r in seed_csv(spark, str(folder / "groups.csv"), CATEGORY_GROUP_MAP).collect())
    assert got == [("Cafe, bars", "Food"), ("Корм", "Family")]


def test_entity_snapshot_stamps_one_load_time(spark):
    at = dt.datetime(2022, 12, 15, 3)
    df = entity_snapshot(spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string"), at)
    assert {(r.last_modified, r.tombstone) for r in df.collect()} == {(at, None)}


def test_index_responses_round_trip_to_landed_points(spark, small_dir):
    pts = pd.read_parquet(f"{small_dir}/cpi_point.parquet")
    responses = []
    for (fetched, series), g in pts.groupby(["fetched_at", "series_id"]):
        data = [
            {"year": r.year, "period": r.period, "periodName": "", "value": r.value,
             "footnotes": [{"code": None, "text": t} for t in r.footnotes]}
            for r in g.itertuples(index=False)
        ]
        body = {"status": "REQUEST_SUCCEEDED", "message": [], "Results": {"series": [{"seriesID": series, "data": data}]}}
        responses.append((json.dumps(body, ensure_ascii=False), fetched.to_pydatetime()))
    responses.append((json.dumps({"status": "REQUEST_NOT_PROCESSED", "message": ["made-up failure for the test"]}), dt.datetime(2022, 12, 1)))
    landed = spark.createDataFrame(responses, "response string, fetched_at timestamp_ntz")
    points, failed = index_flatten(landed)
    assert failed.count() == 1
    got = sorted((r.series_id, r.year, r.period, r.value, tuple(r.footnotes), r.fetched_at) for r in points.collect())
    want = sorted((r.series_id, r.year, r.period, r.value, tuple(r.footnotes), r.fetched_at.to_pydatetime()) for r in pts.itertuples(index=False))
    assert got == want


def test_update_and_soft_delete_touch_only_their_rows(spark):
    at = dt.datetime(2022, 12, 15)
    t0 = dt.datetime(2022, 1, 1)
    target = spark.createDataFrame([(1, "a", t0, None), (2, "b", t0, None)], "id bigint, v string, last_modified timestamp_ntz, tombstone timestamp_ntz")
    upd = mu.update_by_key(target, spark.createDataFrame([(2, "B"), (3, "C")], "id bigint, v string"), "id", at, ["v"])
    assert sorted(tuple(r) for r in upd.collect()) == [(1, "a", t0, None), (2, "B", at, None)]
    dele = mu.soft_delete(upd, spark.createDataFrame([(1,), (1,)], "id bigint"), "id", at)
    assert sorted(tuple(r) for r in dele.collect()) == [(1, "a", t0, at), (2, "B", at, None)]
