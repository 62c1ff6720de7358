"""Results do not depend on the session time zone: all times are wall-clock values."""

from __future__ import annotations

import pytest

from tallyfold.plans import diary, ledger, marts


@pytest.mark.parametrize(
    "job",
    [marts.convert_to_usd, ledger.ledger_load_mode, diary.sleep_weekly_summary],
)
def test_same_result_in_another_session_zone(spark, small_dir, job):
    want = sorted(map(tuple, job(spark, small_dir).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(map(tuple, job(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want
