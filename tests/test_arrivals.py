"""Tables that arrive as folders or in parts, and inputs beyond the usual range."""

from __future__ import annotations

import datetime as dt
import itertools
import os

from pyspark.sql import functions as F

from tallyfold.io import version_paths
from tallyfold.plans import diary, ledger, marts
from tallyfold.schemas import DIARY_ENTRY
from tallyfold.sources.feeds import candles_flatten
from tallyfold.streaming import jobs


def test_a_landing_in_two_arrivals_and_a_folder_is_applied_whole(spark, small_dir, tmp_path):
    for name in ("ledger_txn", "ledger_txn_fetch"):
        os.symlink(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    changes = spark.read.parquet(f"{small_dir}/ledger_change.parquet")
    # All history comes first, and the newest landing in two parts; an object's changes arrive together.
    even = (F.col("object_id") % 2 == 0) | (F.col("last_modified") < F.lit(ledger.LOAD_TIME.isoformat(sep=" ")).cast("timestamp_ntz"))
    changes.where(even).repartition(3).write.parquet(str(tmp_path / "ledger_change.parquet"))
    jobs.stream_ledger_changes(spark, str(tmp_path))
    changes.where(~even).repartition(2).write.parquet(str(tmp_path / "ledger_change_2.parquet"))
    found = jobs.stream_ledger_changes(spark, str(tmp_path))
    expected = ledger.apply_ledger_changes(spark, small_dir)
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_publishing_again_gives_a_new_version_of_the_same_mart(spark, small_dir):
    first = marts.expenses_by_month_mart(spark, small_dir).count()
    assert marts.expenses_by_month_mart(spark, small_dir).count() == first
    assert marts.published_mart(spark, small_dir, "expenses_by_month").count() == first


def test_small_closes_are_kept(spark):
    page = '{"Response": "Success", "Data": {"Data": [{"time": 1600000000, "close": 0.004}, {"time": 1600086400, "close": 0}]}}'
    quotes, _ = candles_flatten(spark.createDataFrame([("X", page)], "currency_code string, page string"))
    assert quotes.count() == 1


def test_diary_fetches_in_any_order_end_in_the_same_entries(spark, tmp_path):
    # Made-up fetches: the second drops one answer and the third the other; entry k gets them in the k-th order.
    answers = ['{"drug_type": "old", "drug_dose": "1"}', '{"drug_type": "new", "bogus": "x"}', '{"drug_dose": "3"}']
    arrivals = [[], [], []]
    for entry, order in enumerate(itertools.permutations(range(3))):
        for arrival, fetch in enumerate(order):
            arrivals[arrival].append((entry, 7, "pill_log", f"2022-01-0{6 - entry} 10:00:00", answers[fetch], dt.datetime(2022, 2, 1 + fetch)))
    ends = []
    for use_watermark in (True, False):
        landed, root, rejects = None, str(tmp_path / f"entries{use_watermark}"), str(tmp_path / f"rejects{use_watermark}")
        for rows in arrivals:
            new = spark.createDataFrame(rows, DIARY_ENTRY)
            landed = new if landed is None or not use_watermark else landed.unionByName(new)
            entries = diary.load_batch(spark, landed, root, rejects, use_watermark)
        ends.append({r.poll_id: r.answers for r in entries.collect()})
        bad = spark.read.parquet(*version_paths(spark, rejects).values())
        assert bad.count() == bad.select("poll_id").distinct().count() == 6
    assert ends == [{k: {"drug_type": "new", "drug_dose": "3"} for k in range(6)}] * 2
