"""Golden cases and properties of the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyfold.functions.money import local_to_utc, minor_to_major
from tallyfold.functions.parsing import lenient_timestamp, strict_int, time_of_day, token_bool
from tallyfold.operators import changes as ch
from tallyfold.operators import diary as d
from tallyfold.operators import rates as r
from tallyfold.schemas import FX_QUOTE, LEDGER_CHANGE, LEDGER_TXN

T0 = dt.datetime(2022, 12, 1)


def fold(actions: list[str]) -> tuple[bool, bool, bool]:
    """The change fold written as a loop, as the ledger source defines it."""
    new = upd = dele = False
    for a in actions:
        if a == "CREATE":
            new = True
        elif a == "UPDATE":
            if not new:
                upd = True
        elif new:
            new = False
        else:
            dele, upd = True, False
    return new, upd, dele


def _changes(spark, seqs: dict[int, list[str]]):
    rows, rev = [], 100
    for obj, acts in seqs.items():
        for i, a in enumerate(acts):
            rev += 1
            rows.append((rev, a, "TRANSACTION", obj, T0 + dt.timedelta(minutes=i), T0))
    return spark.createDataFrame(rows, LEDGER_CHANGE)


SEQUENCES = {
    1: ["CREATE"], 2: ["CREATE", "UPDATE"], 3: ["CREATE", "DELETE"], 4: ["CREATE", "UPDATE", "DELETE"],
    5: ["CREATE", "DELETE", "CREATE"], 6: ["UPDATE"], 7: ["UPDATE", "UPDATE"], 8: ["DELETE"],
    9: ["UPDATE", "DELETE"], 10: ["DELETE", "UPDATE"], 11: ["UPDATE", "CREATE"], 12: ["DELETE", "CREATE"],
}


def test_compaction_of_every_sequence(spark):
    got = {x.object_id: (x.is_new, x.is_updated, x.is_deleted) for x in ch.compact(_changes(spark, SEQUENCES)).collect()}
    assert got == {k: fold(v) for k, v in SEQUENCES.items()}
    assert got[3] == (False, False, False)
    assert got[10] == (False, True, True)
    assert got[11] == (True, True, False)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["CREATE", "UPDATE", "DELETE"]), min_size=1, max_size=7), min_size=1, max_size=6))
def test_compaction_equals_loop_fold(spark, seqs):
    seqs = dict(enumerate(seqs, start=1))
    got = {x.object_id: (x.is_new, x.is_updated, x.is_deleted) for x in ch.compact(_changes(spark, seqs)).collect()}
    assert got == {k: fold(v) for k, v in seqs.items()}


def test_compaction_breaks_equal_dates_by_revision(spark):
    rows = [(2, "DELETE", "TRANSACTION", 7, T0, T0), (1, "CREATE", "TRANSACTION", 7, T0, T0)]
    (x,) = ch.compact(spark.createDataFrame(rows, LEDGER_CHANGE)).collect()
    assert (x.is_new, x.is_updated, x.is_deleted, x.n_changes, x.last_revision) == (False, False, False, 2, 2)


def _txn(i, amount, tomb=None):
    return (i, 5, 4, 1, False, T0, 3, "EXPENSE", 8, amount, "c", None, 1, T0, tomb)


def test_apply_changes_inserts_replaces_and_tombstones(spark):
    at = dt.datetime(2022, 12, 15, 3)
    target = spark.createDataFrame([_txn(1, -100), _txn(2, -200), _txn(3, -300), _txn(4, -400, T0)], LEDGER_TXN)
    flags = spark.createDataFrame(
        [("TRANSACTION", 1, False, True, False), ("TRANSACTION", 2, False, False, True),
         ("TRANSACTION", 4, True, False, True), ("TRANSACTION", 9, True, False, False),
         ("TRANSACTION", 10, True, False, False), ("TRANSACTION", 3, False, True, True)],
        "change_object_type string, object_id bigint, is_new boolean, is_updated boolean, is_deleted boolean",
    )
    fetch_schema = LEDGER_TXN.fieldNames()[:13]
    pay = spark.createDataFrame(
        [_txn(1, -111)[:13], _txn(4, -444)[:13], _txn(9, -999)[:13], _txn(3, -333)[:13]],
        ", ".join(f"{n} {t.simpleString()}" for n, t in zip(fetch_schema, [f.dataType for f in LEDGER_TXN.fields][:13])),
    )
    out = {x.id: x for x in ch.apply_changes(target, flags, pay, at).collect()}
    assert sorted(out) == [1, 2, 3, 4, 9]
    assert (out[1].amount, out[1].last_modified, out[1].tombstone) == (-111, at, None)
    assert (out[2].amount, out[2].last_modified, out[2].tombstone) == (-200, T0, at)
    assert (out[3].amount, out[3].tombstone) == (-333, at)
    assert (out[4].amount, out[4].tombstone) == (-444, None)
    assert (out[9].amount, out[9].last_modified) == (-999, at)


def _forest(spark, rows):
    return spark.createDataFrame(
        [(i, p, fam, "EXPENSE_CATEGORY", n, False, 0, T0, tomb) for i, p, fam, n, tomb in rows],
        "id bigint, parent_id bigint, budget_family_id bigint, object_type string, name string, is_hidden boolean, "
        "sort int, last_modified timestamp_ntz, tombstone timestamp_ntz",
    )


FOREST = [
    (1, -1, 1, "Food", None), (2, 1, 1, "Cafe", None), (3, 2, 1, "Coffee", None), (4, 1, 1, "Groceries ", None),
    (5, 99, 1, "Orphan", None), (6, 7, 1, "Loop a", None), (7, 6, 1, "Loop b", None),
    (8, -1, 1, "Gone", T0), (9, 8, 1, "Under gone", None), (10, 1, 2, "Other family parent", None),
    (11, -1, 2, "Root two", None),
]


def test_parsers(spark):
    df = spark.createDataFrame(
        [(" 42 ", "Yes", "2022-03-01T10:15:00-05:00", "7:05"), ("4.5", "off", "2022-03-01 10:15:00", "25:00"),
         ("two", "maybe", "garbage", "07:05:09"), (None, None, None, None), ("-3", "T", "2022-03-01Z", "7:5")],
        "i string, b string, t string, h string",
    )
    got = df.select(strict_int("i").alias("i"), token_bool("b").alias("b"), lenient_timestamp("t").alias("t"), time_of_day("h").alias("h")).collect()
    assert [x.i for x in got] == [42, None, None, None, -3]
    assert [x.b for x in got] == [True, False, None, None, True]
    assert [x.t for x in got] == [dt.datetime(2022, 3, 1, 10, 15), dt.datetime(2022, 3, 1, 10, 15), None, None, dt.datetime(2022, 3, 1)]
    assert [x.h for x in got] == ["07:05:00", None, "07:05:09", None, None]


def test_money_and_time_zone_helpers(spark):
    df = spark.createDataFrame(
        [(-1999, dt.datetime(2022, 11, 6, 1, 30)), (5, dt.datetime(2022, 3, 13, 2, 30)), (0, dt.datetime(2022, 7, 1, 12, 0))],
        "a bigint, t timestamp_ntz",
    )
    got = df.select(minor_to_major("a").alias("m"), local_to_utc("t", "America/New_York").alias("u")).collect()
    assert [x.m for x in got] == [Decimal("-19.99"), Decimal("0.05"), Decimal("0.00")]
    assert [x.u for x in got] == [dt.datetime(2022, 11, 6, 6, 30), dt.datetime(2022, 3, 13, 7, 30), dt.datetime(2022, 7, 1, 16, 0)]


def _quotes(spark, rows):
    return spark.createDataFrame([(i, t, b, c, Decimal(v)) for i, t, b, c, v in rows], FX_QUOTE)


def test_cross_rates_round_half_away_and_zero_divisor(spark):
    q = _quotes(spark, [
        (1, T0, "EUR", "USD", "2.00"), (2, T0, "EUR", "GBP", "2.01"), (3, T0, "EUR", "USD", "0.00"),
        (4, T0, "USD", "BTC", "0.01"),
    ])
    got = sorted((x.quote_id, x.usd_quote_id, x.currency_code, x.rate) for x in r.cross_rates(q).collect())
    assert got == [
        (1, None, "EUR", Decimal("0.50")), (2, 1, "GBP", Decimal("1.01")), (2, 3, "GBP", None),
        (3, None, "EUR", None), (4, None, "BTC", Decimal("0.01")),
    ]


def test_daily_rates_take_the_rate_in_force_at_midnight(spark):
    q = _quotes(spark, [
        (1, dt.datetime(2022, 1, 3), "USD", "AAA", "1.00"),
        (2, dt.datetime(2022, 1, 4, 14, 15), "USD", "AAA", "2.00"),
        (3, dt.datetime(2022, 1, 6), "USD", "AAA", "3.00"), (4, dt.datetime(2022, 1, 6), "USD", "AAA", "4.00"),
        (5, dt.datetime(2022, 1, 3), "USD", "BBB", "9.00"),
    ])
    got = sorted((x.date_day.day, x.currency_code, x.rate) for x in r.daily_rates(r.cross_rates(q)).collect())
    assert got == [
        (3, "AAA", Decimal("1.00")), (3, "BBB", Decimal("9.00")), (4, "AAA", Decimal("1.00")), (4, "BBB", Decimal("9.00")),
        (5, "AAA", Decimal("2.00")), (5, "BBB", Decimal("9.00")), (6, "AAA", Decimal("4.00")), (6, "BBB", Decimal("9.00")),
    ]


def _brute_streaks(days: set[dt.date], first: dt.date, as_of: dt.date):
    out, run, last = {}, 0, None
    d0 = first
    while d0 <= as_of:
        if d0 in days:
            run, last = run + 1, d0
            out[d0] = (run, 0)
        else:
            run = 0
            out[d0] = (0, (d0 - last).days)
        d0 += dt.timedelta(days=1)
    return out


def test_diary_fields_come_from_the_latest_fetch_that_has_them(spark):
    # Made-up diary answers for the test.
    rows = [
        (1, 10, "pill_log", "2022-01-01 08:00:00", '{"drug_type": "a", "drug_dose": "1", "mood": "x"}', T0),
        (1, 10, "pill_log", "2022-01-01T09:00:00+03:00", '{"drug_dose": "2", "drug_purpose": null}', T0 + dt.timedelta(days=1)),
        (2, 10, "unknown_poll", "2022-01-01 08:00:00", "{}", T0),
    ]
    landed = spark.createDataFrame(rows, "poll_id bigint, user_id bigint, poll_name string, poll_ts string, answers string, fetched_at timestamp_ntz")
    (e,) = d.merge_fetches(landed).collect()
    assert e.poll_ts == dt.datetime(2022, 1, 1, 9)
    assert e.answers == {"drug_type": "a", "drug_dose": "2", "drug_purpose": None}


def test_diary_answers_are_shuffled_once_per_fetch_not_per_field(spark):
    # Made-up diary answers for the test; the second repeats a key.
    rows = [
        (i, 10, "pill_log", "2022-01-01 08:00:00", '{"drug_type": "a", "drug_dose": "1", "drug_type": "b"}', T0 + dt.timedelta(days=n))
        for i, n in ((1, 0), (1, 1), (2, 0))
    ]
    landed = spark.createDataFrame(rows, "poll_id bigint, user_id bigint, poll_name string, poll_ts string, answers string, fetched_at timestamp_ntz")
    merged = d.merge_fetches(landed)
    assert [e.answers for e in merged.collect()] == [{"drug_type": "b", "drug_dose": "1"}] * 2
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    assert "Generate" not in plan and "Join" not in plan


def test_upsert_is_idempotent(spark):
    from tallyfold.operators.mutations import upsert

    stored = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    incoming = spark.createDataFrame([(2, "B"), (3, "C")], "k bigint, v string")
    once = upsert(stored, incoming, ["k"])
    twice = upsert(once, incoming, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [(1, "a"), (2, "B"), (3, "C")]


def test_late_changes_are_counted_in_revision_order(spark):
    rows = [(i, "UPDATE", "ACCOUNT", i, T0 + dt.timedelta(days=dd), T0) for i, dd in [(1, 5), (2, 1), (3, 6), (4, 6), (5, 2)]]
    log = spark.createDataFrame(rows + rows[:1], LEDGER_CHANGE)
    got = sum(x.late for x in ch.daily_volume(log).collect())
    assert got == 2


def _valid_sequence(rnd: random.Random, exists: bool, n: int) -> tuple[list[str], bool]:
    """A change sequence the source can produce: CREATE only when absent, UPDATE/DELETE only when present."""
    out = []
    for _ in range(n):
        a = rnd.choice(["UPDATE", "DELETE"]) if exists else "CREATE"
        out.append(a)
        exists = a != "DELETE"
    return out, exists


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_any_batching_gives_the_same_live_rows(spark, seed):
    rnd = random.Random(seed)
    at = dt.datetime(2022, 12, 15, 3)
    stored, fetched, changes, rev = [], [], [], 0
    for obj in range(1, 25):
        exists = rnd.random() < 0.5
        if exists:
            stored.append(_txn(obj, -obj))
        seq, alive = _valid_sequence(rnd, exists, rnd.randint(1, 5))
        for a in seq:
            rev += 1
            changes.append((rev, a, "TRANSACTION", obj, T0 + dt.timedelta(minutes=rev), T0))
        if alive:
            fetched.append(_txn(obj, -1000 - obj)[:13])
    target = spark.createDataFrame(stored, LEDGER_TXN)
    fetch_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LEDGER_TXN.fields[:13])
    pay = spark.createDataFrame(fetched, fetch_schema)
    log = spark.createDataFrame(changes, LEDGER_CHANGE)

    def live(df):
        return {r.id: r.amount for r in df.collect() if r.tombstone is None}

    whole = live(ch.apply_changes(target, ch.compact(log), pay, at))
    cut = rnd.randint(1, rev - 1)
    first = ch.apply_changes(target, ch.compact(log.where(F.col("revision_id") <= cut)), pay, at)
    split = live(ch.apply_changes(first, ch.compact(log.where(F.col("revision_id") > cut)), pay, at))
    assert whole == split == {r[0]: r[9] for r in fetched}


def test_apply_changes_large_batch_path_matches_broadcast_path(spark, small_dir):
    from tallyfold.io import table
    from tallyfold.plans import ledger

    cursor, batch = ledger.current_batch(spark, small_dir)
    flags = ch.compact(batch.where(F.col("change_object_type") == "TRANSACTION"))
    txn, pay = table(spark, small_dir, "ledger_txn"), table(spark, small_dir, "ledger_txn_fetch")
    at = dt.datetime(2022, 12, 15, 3)
    one = sorted(map(tuple, ch.apply_changes(txn, flags, pay, at).collect()))
    two = sorted(map(tuple, ch.apply_changes(txn, flags, pay, at, batch_broadcast_rows=0, flag_broadcast_rows=0).collect()))
    assert one == two


def test_conform_separates_rows_that_do_not_fit(spark):
    from tallyfold.operators.mutations import conform
    from tallyfold.schemas import CPI_INDEX

    rows = spark.createDataFrame(
        [
            ("2022-01-01 00:00:00", "0000", "SA0", "296.80", ""),
            ("2022-01-01 00:00:00", "0000", "SA0", "296.80", ""),
            ("2022-02-01 00:00:00", "0000", "SA0", "12345678901.5", ""),
            ("2022-03-01 00:00:00", "0000", "TOOLONGITEM1", "1.00", ""),
            ("2022-04-01 00:00:00", None, "SA0", "1.00", ""),
            ("2022-05-01 00:00:00", "0000", "SA0", "1.00", "a"),
            ("2022-05-01 00:00:00", "0000", "SA0", "2.00", "b"),
        ],
        "date string, area_code string, item_code string, value string, footnotes string",
    )
    valid, rejected = conform(rows, CPI_INDEX, ["date", "area_code", "item_code"], {"item_code": 10})
    assert valid.count() == 1
    assert sorted(r.reason for r in rejected.collect()) == ["bad_type", "key_conflict", "key_conflict", "null_field", "too_long"]
