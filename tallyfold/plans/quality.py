"""Data-quality jobs over staged quotes, the stored index and the category models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.functions.money import ntz_lit
from tallyfold.io import table
from tallyfold.operators import cpi as cpi_ops
from tallyfold.operators import hierarchy as h
from tallyfold.operators import quality as q
from tallyfold.plans.marts import EXPENSE, build_daily_rates, build_groups, build_paths
from tallyfold.plans.staging import stage_categories

NOW = dt.datetime(2022, 12, 15)
QUOTE_COLUMNS = ["id", "ts", "base_currency_code", "currency_code", "rate"]


def _two_months_before(t: dt.datetime) -> dt.datetime:
    m = t.month - 2
    y = t.year + (m - 1) // 12
    m = (m - 1) % 12 + 1
    return t.replace(year=y, month=m)


def quality_report(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Every declared assertion, passing or not, with its failure count and status."""
    quotes = table(spark, data_dir, "fx_quote")
    index = cpi_ops.load_index(table(spark, data_dir, "cpi_point"))
    cats = table(spark, data_dir, "budget_category")
    paths = build_paths(cats, EXPENSE)
    closure = h.closure_from_paths(paths)
    groups = build_groups(closure, table(spark, data_dir, "category_group_map"))
    live = stage_categories(cats, EXPENSE, "expense_category_id")
    mapping = table(spark, data_dir, "category_group_map")
    labelled = cpi_ops.label(index, table(spark, data_dir, "cpi_code"))
    not_root = F.col("ancestor_id") != h.ROOT_ID
    results = [
        q.unique("quotes", quotes, ["ts", "currency_code"]),
        q.recency("quotes", quotes, "ts", now - dt.timedelta(days=1)),
        *q.row_checks("quotes", quotes, [q.not_null("id")]),
        q.unique("quotes", quotes, ["id"]),
        *q.row_checks(
            "quotes",
            quotes,
            [
                q.not_null("ts"),
                q.not_null("base_currency_code"),
                q.not_null("currency_code"),
                q.not_null("rate"),
                q.length_is("base_currency_code"),
                q.length_is("currency_code"),
            ],
        ),
        q.unique("index", index, ["date", "area_code", "item_code"]),
        q.recency("index", index, "date", _two_months_before(now)),
        *q.row_checks("index", index, [q.not_null(c) for c in ["date", "area_code", "item_code", "value"]]),
        q.relationship("closure", closure, "id", live, "expense_category_id"),
        q.relationship("closure", closure, "name", live, "name"),
        *q.row_checks("closure", closure, [q.expression_ge_1("depth"), q.expression_ge_1("ancestor_distance")]),
        q.relationship("closure", closure, "ancestor_id", live, "expense_category_id", not_root, "relationship_where"),
        q.relationship("closure", closure, "ancestor_name", live, "name", not_root, "relationship_where"),
        q.unique("groups", groups, ["expense_category_id"]),
        q.same_row_count("groups", groups, live),
        q.relationship("groups", groups, "expense_category_id", live, "expense_category_id"),
        q.relationship("groups", groups, "name", live, "name"),
        *q.row_checks("groups", groups, [q.expression_ge_1("depth"), q.not_null("category_group")]),
        q.relationship("groups", groups, "category_group", mapping, "category_group"),
        *q.row_checks("labelled", labelled, [q.not_null("area_name"), q.not_null("item_name")]),
    ]
    return q.report(results)


def dq_failing_quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored quotes that break a column assertion, one row per broken assertion."""
    quotes = table(spark, data_dir, "fx_quote")
    per_row = [F.when(F.col(c).isNull(), F.lit(f"not_null_{c}")) for c in QUOTE_COLUMNS] + [
        F.when(F.col(c).isNotNull() & (F.length(c) != 3), F.lit(f"length_3_{c}"))
        for c in ["base_currency_code", "currency_code"]
    ]
    row_fails = quotes.select("id", F.explode(F.array(*per_row)).alias("check_name")).where(
        F.col("check_name").isNotNull()
    )
    pairs = (
        quotes.where(F.col("ts").isNotNull() & F.col("currency_code").isNotNull())
        .groupBy("ts", "currency_code")
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )
    shared = quotes.join(pairs, ["ts", "currency_code"], "left_semi").select("id", F.lit("compound_unique").alias("check_name"))
    ids = quotes.where(F.col("id").isNotNull()).groupBy("id").count().where(F.col("count") > 1).select(
        "id", F.lit("unique_id").alias("check_name")
    )
    return row_fails.unionByName(shared).unionByName(ids).distinct()


def dq_group_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped categories against live categories: orphans and cycles show as a gap."""
    cats = table(spark, data_dir, "budget_category")
    closure = h.closure_from_paths(build_paths(cats, EXPENSE))
    groups = build_groups(closure, table(spark, data_dir, "category_group_map"))
    live = stage_categories(cats, EXPENSE, "expense_category_id").agg(F.count("*").alias("live_categories"))
    grouped = groups.agg(F.count("*").alias("grouped_rows"))
    a = live.select(F.lit(1).alias("_k"), "live_categories")
    b = grouped.select(F.lit(1).alias("_k"), "grouped_rows")
    return a.join(b, "_k").select(
        "live_categories", "grouped_rows", (F.col("live_categories") == F.col("grouped_rows")).alias("passed")
    )


def dq_rate_recency(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Warn when the newest quote or index month is older than allowed."""
    quotes = table(spark, data_dir, "fx_quote").agg(F.max("ts").alias("newest"))
    index = cpi_ops.load_index(table(spark, data_dir, "cpi_point")).agg(F.max("date").alias("newest"))
    q_lim, i_lim = now - dt.timedelta(days=1), _two_months_before(now)

    def row(df: DataFrame, model: str, limit: dt.datetime) -> DataFrame:
        lim = ntz_lit(limit)
        return df.select(
            F.lit(model).alias("model"),
            "newest",
            lim.alias("limit"),
            F.coalesce(F.col("newest") < lim, F.lit(True)).alias("stale"),
            F.lit("warn").alias("severity"),
        )

    return row(quotes, "quotes", q_lim).unionByName(row(index, "index", i_lim))


def dq_transaction_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live transactions whose currency or category reference is dangling or foreign."""
    txn = table(spark, data_dir, "ledger_txn").where(F.col("tombstone").isNull())
    cur = table(spark, data_dir, "ledger_currency").where(F.col("tombstone").isNull()).select(
        F.col("id").alias("currency_id"), F.col("budget_family_id").alias("cur_family")
    )
    cats = table(spark, data_dir, "budget_category").where(F.col("tombstone").isNull()).select(
        F.col("id").alias("budget_object_id"), F.col("object_type").alias("cat_type"), F.col("budget_family_id").alias("cat_family")
    )
    want = F.when(F.col("operation_type") == "EXPENSE", F.lit("EXPENSE_CATEGORY")).when(
        F.col("operation_type") == "INCOME", F.lit("INCOME_SOURCE")
    )
    t = txn.select("id", "currency_id", "budget_object_id", "budget_family_id", want.alias("cat_type"))
    j = t.join(cur, "currency_id", "left").join(cats, ["budget_object_id", "cat_type"], "left")
    checks = F.array(
        F.when(F.col("cur_family").isNull(), F.lit("currency")),
        F.when(F.col("cat_type").isNotNull() & F.col("cat_family").isNull(), F.lit("category")),
        F.when(
            (F.col("cur_family").isNotNull() & (F.col("cur_family") != F.col("budget_family_id")))
            | (F.col("cat_family").isNotNull() & (F.col("cat_family") != F.col("budget_family_id"))),
            F.lit("family"),
        ),
    )
    return j.select("id", F.explode(checks).alias("check_name")).where(F.col("check_name").isNotNull())


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live transactions entered more than once: same family, user, category,
    account, amount and operation time.

    Grouped on the full entry key (no pairing within groups), one row per
    repeated key with how many live copies it has and their ids' range.
    """
    txn = table(spark, data_dir, "ledger_txn").where(F.col("tombstone").isNull())
    key = ["budget_family_id", "user_nuid", "budget_object_id", "account_id", "operation_type", "amount", "operation_date"]
    return (
        txn.groupBy(*key)
        .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where(F.col("copies") > 1)
    )


def rate_jumps(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Days where a currency's per-dollar rate moved by more than ``threshold``
    (relative) from the previous day: candidates for bad or rounded quotes."""
    daily = build_daily_rates(table(spark, data_dir, "fx_quote"))
    w = Window.partitionBy("currency_code").orderBy("date_day")
    prev = daily.withColumn("prev_rate", F.lag("rate").over(w))
    change = (F.col("rate").cast("double") / F.col("prev_rate").cast("double")) - 1.0
    return prev.where((F.col("prev_rate") > 0) & (F.abs(change) > threshold)).select(
        "currency_code", "date_day", "prev_rate", "rate", change.alias("relative_change")
    )
