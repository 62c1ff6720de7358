"""The value in force at an event, against a search through all values."""

from __future__ import annotations

import datetime as dt
import random

from tallyfold.operators.asof import in_force


def test_in_force_matches_a_search_through_all_values(spark):
    rng, start = random.Random(3), dt.datetime(2022, 1, 1)

    def time() -> dt.datetime:
        return start + dt.timedelta(hours=6 * rng.randrange(80))

    values = [(rng.choice("ab"), time(), k % 7, float(k)) for k in range(60)] + [(None, start, 1, 1.0), ("a", None, 1, 1.0), ("d", start, 1, None)]
    events = [(k, rng.choice(["a", "a", "a", "b", "c", "d", None]), time()) for k in range(300)] + [(1, "a", None), (1, "a", None)]
    found = in_force(
        spark.createDataFrame(events, "id int, code string, at timestamp_ntz").repartition(4),
        spark.createDataFrame(values, "code string, ts timestamp_ntz, n int, rate double").repartition(4),
        "code", "at", "ts",
    ).collect()

    def expected(code, at):
        fits = [v[1:] for v in values if code is not None and v[0] == code and v[1] is not None and at is not None and v[1] <= at]
        return max(fits, default=None)

    assert sorted(((r.id, r.code, r.at, r.in_force and tuple(r.in_force)) for r in found), key=str) == sorted(((i, c, t, expected(c, t)) for i, c, t in events), key=str)


def test_in_force_without_values_or_events(spark):
    events = spark.createDataFrame([(1, "a", dt.datetime(2022, 1, 1))], "id int, code string, at timestamp_ntz")
    values = spark.createDataFrame([], "code string, ts timestamp_ntz, rate double")
    assert [r.in_force for r in in_force(events, values, "code", "at", "ts").collect()] == [None]
    assert in_force(events.limit(0), values, "code", "at", "ts").count() == 0
