"""Whole jobs: reruns, streams against batches, approximations, checks and plans."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyfold.io import table
from tallyfold.operators import quality as q
from tallyfold.plans import diary, feeds, ledger, marts, prices, quality, reports, warehouse
from tallyfold.streaming import jobs as streams


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_loads_are_idempotent(spark, small_dir):
    for job in (prices.cpi_load, diary.diary_load, ledger.ledger_incremental_load):
        first = _sorted(job(spark, small_dir))
        again = _sorted(job(spark, small_dir))
        assert first == again


def test_streams_end_where_the_batch_jobs_end(spark, small_dir):
    assert _sorted(streams.stream_cpi_upsert(spark, small_dir)) == _sorted(prices.cpi_load(spark, small_dir))
    want = {(r.poll_name, r.poll_id, r.user_id): (r.poll_ts, r.answers) for r in diary.diary_load(spark, small_dir).collect()}
    got = {(r.poll_name, r.poll_id, r.user_id): (r.poll_ts, r.answers) for r in streams.stream_diary_upsert(spark, small_dir).collect()}
    assert got == want
    assert _sorted(streams.stream_ledger_changes(spark, small_dir)) == _sorted(ledger.apply_ledger_changes(spark, small_dir))
    # A restart from the checkpoint finds nothing new and leaves the table as it was.
    assert _sorted(streams.stream_ledger_changes(spark, small_dir)) == _sorted(ledger.apply_ledger_changes(spark, small_dir))


def test_quote_stream_keeps_the_smallest_id_per_key(spark, small_dir):
    got = streams.stream_append_quotes(spark, small_dir).toPandas()
    raw = pd.read_parquet(f"{small_dir}/fx_quote.parquet")
    want = raw.sort_values("id").drop_duplicates(["ts", "base_currency_code", "currency_code"])
    assert sorted(got["id"]) == sorted(want["id"])


def test_fiat_feed_against_a_row_by_row_reading(spark, small_dir):
    got = feeds.fx_feed_quotes(spark, small_dir).toPandas()
    wide = pd.read_parquet(f"{small_dir}/fx_wide.parquet")
    quotes = pd.read_parquet(f"{small_dir}/fx_quote.parquet")
    cur = pd.read_parquet(f"{small_dir}/ledger_currency.parquet")
    txn = pd.read_parquet(f"{small_dir}/ledger_txn.parquet")
    wanted = set(cur[cur.tombstone.isna()].currency_code.dropna()) - {"EUR"}
    first = txn[txn.tombstone.isna()].operation_date.min().date() - dt.timedelta(days=1)
    eur = quotes[quotes.base_currency_code == "EUR"]
    marks = eur.groupby("currency_code").ts.max().dt.date.to_dict()
    best = {}
    for row in wide.sort_values("source_file").itertuples(index=False):
        day = dt.date.fromisoformat(row.Date)
        for code in wanted:
            text = getattr(row, code, None)
            if text is None or text.strip() in ("N/A", ""):
                continue
            if (day > marks[code]) if code in marks else (day >= first):
                best[(day, code)] = text
    assert {(t.date(), c) for t, c in zip(got.ts, got.currency_code)} == set(best)
    assert got.id.is_unique and got.id.min() > quotes.id.max()


def test_approximate_quantiles_are_within_their_rank_bound(spark, small_dir):
    approx = {r.category_group: r for r in reports.spend_quantiles_approx(spark, small_dir).collect()}
    e = marts.expenses_frame(spark, small_dir).where(F.col("amount_usd").isNotNull()).toPandas()
    for group, rows in e.groupby("category_group"):
        xs = sorted(abs(v) for v in rows.amount_usd)
        n = len(xs)
        assert approx[group].n == n
        for p, got in ((0.5, approx[group].p50), (0.9, approx[group].p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_active_users_are_within_five_percent(spark, small_dir):
    got = {r.month: r for r in reports.active_users_approx(spark, small_dir).collect()}
    txn = table(spark, small_dir, "ledger_txn").where(F.col("tombstone").isNull())
    exact = txn.groupBy(F.trunc(F.to_date("operation_date"), "month").alias("month")).agg(
        F.count_distinct("user_nuid").alias("u"), F.count("*").alias("n")
    )
    for r in exact.collect():
        a = got[r.month]
        assert a.transactions == r.n
        assert abs(a.active_users - r.u) <= (1 if r.u < 20 else 0.05 * r.u)


def test_quality_report_lists_every_assertion(spark, small_dir):
    rep = quality.quality_report(spark, small_dir).collect()
    assert len(rep) == 31
    assert {(r.model, r.check_name) for r in rep} >= {("quotes", "unique(id)"), ("groups", "row_count_equal()")}
    assert all(r.status == ("pass" if r.failures == 0 else ("warn" if r.severity == "warn" else "fail")) for r in rep)


def test_checks_catch_planted_faults(spark):
    df = spark.createDataFrame(
        [(1, "USD", 1), (1, "EURO", 0), (None, None, 2), (3, "GBP", None)], "id bigint, code string, depth int"
    )
    parent = spark.createDataFrame([(1,), (2,)], "id bigint")
    results = {
        r.check_name: r.failures.first()[0]
        for r in [
            *q.row_checks("m", df, [q.not_null("id"), q.length_is("code"), q.expression_ge_1("depth")]),
            q.unique("m", df, ["id"]),
            q.relationship("m", df, "id", parent, "id"),
            q.relationship("m", df, "depth", parent, "id", F.col("code") != "USD", "relationship_where"),
            q.same_row_count("m", df, parent),
            q.recency("m", df.withColumn("ts", F.lit(dt.datetime(2020, 1, 1))), "ts", dt.datetime(2022, 1, 1)),
        ]
    }
    assert results == {
        "not_null(id)": 1, "length_3(code)": 1, "expression_ge_1(depth)": 1, "unique(id)": 1,
        "relationship(id)": 1, "relationship_where(depth)": 1, "row_count_equal()": 1, "recency(ts)": 1,
    }


def test_conversion_plan_broadcasts_rates_and_has_no_nested_loop(spark, small_dir):
    plan = marts.convert_to_usd(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan or "AdaptiveSparkPlan" in plan


def test_monthly_mart_aggregates_before_fanning_out(spark, small_dir):
    plan = marts.expenses_by_month_frame(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") >= 2


def test_sql_helpers_match_the_column_helpers(spark, small_dir):
    got = warehouse.sql_functions(spark, small_dir)
    staged = marts.stage_transactions(table(spark, small_dir, "ledger_txn"))
    a = {(r.transaction_id, r.amount, r.operation_date) for r in got.collect()}
    b = {(r.transaction_id, r.amount, r.operation_date) for r in staged.collect()}
    assert a == b


def test_forecast_covers_each_family_for_the_horizon(spark, small_dir):
    f = reports.monthly_spend_forecast(spark, small_dir, horizon=3).toPandas()
    assert (f.groupby("budget_family_id").size() == 3).all()
    assert (f.forecast_usd >= 0).all()


@pytest.mark.parametrize(
    "job",
    [marts.expenses_by_month_frame, diary.daily_streaks, ledger.apply_ledger_changes, reports.top_categories_per_family],
)
def test_fact_sized_plans_have_no_global_window_or_nested_loop(spark, small_dir, job):
    df = job(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad
    # A single-partition exchange is only allowed above partial aggregates
    # (bounded results such as runtime bloom filters), never above rows.
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "partial_" in lines[i + 1], lines[i + 1]


def test_depth_one_subtree_totals_equal_the_matched_facts(spark, small_dir):
    by_id = marts.expenses_by_category_id_by_month(spark, small_dir)
    top = by_id.where(F.col("category_depth") == 1).agg(F.sum("amount_usd")).first()[0]
    closure = marts.expense_category_closure(spark, small_dir).select("id").distinct()
    facts = (
        marts.convert_to_usd(spark, small_dir)
        .where(F.col("operation_type") == "EXPENSE")
        .join(closure.withColumnRenamed("id", "budget_object_id"), "budget_object_id", "left_semi")
    )
    want = facts.agg(F.sum("amount_usd")).first()[0]
    assert math.isclose(top, want, rel_tol=1e-9)


def test_full_reload_is_the_live_snapshot_stamped_once(spark, small_dir):
    out = ledger.ledger_full_load(spark, small_dir)
    rows = out.collect()
    assert {r.tombstone for r in rows} == {None}
    assert {r.last_modified for r in rows} == {ledger.LOAD_TIME}
    live = ledger.apply_ledger_changes(spark, small_dir).where(F.col("tombstone").isNull())
    found, expected = {r.id for r in rows}, {r.id for r in live.select("id").collect()}
    assert len(found) == len(rows) and expected <= found
    # Beyond the incremental load it has what the source holds but the feed only ever reported as updated.
    stored = {r.id for r in table(spark, small_dir, "ledger_txn").select("id").collect()}
    fetched = {r.id for r in table(spark, small_dir, "ledger_txn_fetch").select("id").collect()}
    assert found - expected <= fetched - stored


def test_published_models_match_their_jobs(spark, small_dir):
    summary = {r.model: r.rows for r in warehouse.publish_models(spark, small_dir).collect()}
    assert summary["expenses_by_month"] == marts.expenses_by_month_frame(spark, small_dir).count()
    assert summary["category_closure"] == marts.expense_category_closure(spark, small_dir).count()
    assert spark.sql("SELECT count(*) FROM ledger_transactions").first()[0] == summary["ledger_transactions"]
    assert str(spark.sql("SELECT minor_to_major(12345)").first()[0]) == "123.45"


def test_seeds_keep_leading_zeros(spark, small_dir):
    seeds = prices.load_seeds(spark, small_dir)
    codes = {r.code for r in seeds.where("seed = 'cpi_code'").collect()}
    assert "0000" in codes


def test_fiat_feed_with_one_shared_watermark_starts_after_the_newest_quote(spark, small_dir):
    from tallyfold.sources.feeds import fiat_quotes_after_watermark

    quotes = table(spark, small_dir, "fx_quote")
    wanted = spark.createDataFrame([("USD",), ("GBP",)], "currency_code string")
    out = fiat_quotes_after_watermark(table(spark, small_dir, "fx_wide"), quotes, wanted, None, per_currency=False)
    newest = quotes.where("base_currency_code = 'EUR'").agg(F.max("ts")).first()[0]
    assert out.count() > 0
    assert out.agg(F.min("ts")).first()[0] > newest
