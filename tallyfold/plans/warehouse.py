"""Whole-warehouse jobs: SQL helpers, publishing models, the refresh after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.io import stored_once, table
from tallyfold.operators import cpi as cpi_ops
from tallyfold.operators import diary as d
from tallyfold.operators import hierarchy as h
from tallyfold.operators import streaks as s
from tallyfold.plans import marts as m
from tallyfold.plans import staging as st

# SQL bodies of the helpers made callable from ad-hoc SQL.
SQL_FUNCTIONS = {
    "minor_to_major": (
        "CREATE OR REPLACE TEMPORARY FUNCTION minor_to_major(amount BIGINT) RETURNS DECIMAL(16,2) "
        "RETURN CAST(CAST(amount AS DECIMAL(20,0)) / CAST(100 AS DECIMAL(18,0)) AS DECIMAL(16,2))"
    ),
    "local_to_utc": (
        "CREATE OR REPLACE TEMPORARY FUNCTION local_to_utc(t TIMESTAMP_NTZ, tz STRING) RETURNS TIMESTAMP_NTZ "
        "RETURN CASE WHEN upper(tz) = 'UTC' THEN t "
        "WHEN convert_timezone('UTC', tz, convert_timezone(tz, 'UTC', t + INTERVAL 3 HOURS) - INTERVAL 3 HOURS) = t "
        "THEN convert_timezone(tz, 'UTC', t + INTERVAL 3 HOURS) - INTERVAL 3 HOURS "
        "ELSE convert_timezone(tz, 'UTC', t) END"
    ),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the money and time-zone helpers as temporary SQL functions."""
    for ddl in SQL_FUNCTIONS.values():
        spark.sql(ddl)
    return list(SQL_FUNCTIONS)


def sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transactions computed in ad-hoc SQL with the registered helpers.

    Publishes the raw transactions as a view and uses ``minor_to_major`` and
    ``local_to_utc`` from SQL, showing the helpers over published views.
    """
    register_sql_functions(spark)
    table(spark, data_dir, "ledger_txn").createOrReplaceTempView("raw_ledger_txn")
    return spark.sql(
        """
        SELECT id AS transaction_id, budget_family_id, operation_type,
               minor_to_major(amount) AS amount,
               local_to_utc(operation_date, 'UTC') AS operation_date,
               local_to_utc(operation_date, 'America/New_York') AS operation_date_from_new_york
        FROM raw_ledger_txn
        WHERE tombstone IS NULL
        """
    )


def _summary(models: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Row count of each model; a row with a number of ``copies`` counts as that many."""
    out = None
    for name, kind, df in models:
        rows = F.coalesce(F.sum("copies"), F.lit(0)) if "copies" in df.columns else F.count("*")
        row = df.agg(rows.alias("rows")).select(
            F.lit(name).alias("model"), F.lit(kind).alias("kind"), "rows"
        )
        out = row if out is None else out.unionByName(row)
    return out


def publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staged and intermediate models as views, the marts as stored tables.

    Views: ``ledger_transactions``, ``family_currencies``, ``expense_categories``,
    ``income_sources``, ``change_feed``, ``stored_quotes``,
    ``price_index``, ``dollar_rates``, ``dollar_transactions``,
    ``category_closure``, ``category_groups``,
    ``category_levels``, ``labelled_price_index`` and the diary views.
    Tables (partitioned by month): ``expenses``, ``expenses_by_month``.
    Returns one row per published model with its kind and row count.
    """
    txn = table(spark, data_dir, "ledger_txn")
    cur = table(spark, data_dir, "ledger_currency")
    cats = table(spark, data_dir, "budget_category")
    quotes = table(spark, data_dir, "fx_quote")
    index = cpi_ops.load_index(table(spark, data_dir, "cpi_point"))
    paths = m.build_paths(cats, m.EXPENSE)
    closure = h.closure_from_paths(paths).cache()
    groups = m.build_groups(closure, table(spark, data_dir, "category_group_map")).cache()
    levels = h.flatten_levels(paths, groups)
    daily = m.build_daily_rates(quotes).cache()
    converted = stored_once(m.convert_currency_frame(txn, cur, daily), "dollar_transactions")
    entries = stored_once(d.merge_fetches(table(spark, data_dir, "diary_entry")), "diary_entries")
    views = [
        ("ledger_transactions", st.stage_transactions(txn)),
        ("family_currencies", st.stage_currencies(cur)),
        ("expense_categories", st.stage_categories(cats, m.EXPENSE, "expense_category_id")),
        ("income_sources", st.stage_categories(cats, m.INCOME, "income_source_id")),
        ("change_feed", st.stage_change_log(table(spark, data_dir, "ledger_change"))),
        ("stored_quotes", st.stage_quotes(quotes)),
        ("price_index", index),
        ("dollar_rates", daily),
        ("dollar_transactions", converted),
        ("category_closure", closure),
        ("category_groups", groups),
        ("category_levels", levels),
        ("labelled_price_index", cpi_ops.label(index, table(spark, data_dir, "cpi_code"))),
        ("headache_entries", d.stage_headache(entries)),
        ("headache_entries_extended", d.stage_headache(entries, extended=True)),
        ("morning_entries", d.stage_morning(entries)),
        ("pill_entries", d.stage_pill(entries)),
    ]
    for name, df in views:
        df.createOrReplaceTempView(name)
    expenses = m.publish_partitioned(
        m.build_expenses(converted, levels, cpi_ops.inflation_factors(index)),
        m.mart_root(spark, data_dir, "expenses"),
        "operation_date",
        "transaction_id",
    )
    by_month = m.publish_partitioned(
        m.build_expenses_by_month(converted, closure, groups),
        m.mart_root(spark, data_dir, "expenses_by_month"),
        "oper_month",
        "budget_family_id",
    )
    expenses.createOrReplaceTempView("expenses")
    by_month.createOrReplaceTempView("expenses_by_month")
    register_sql_functions(spark)
    return _summary(
        [(n, "view", spark.table(n)) for n, _ in views]
        + [("expenses", "table", expenses), ("expenses_by_month", "table", by_month)]
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every staged view, intermediate model and both marts after a load.

    Runs in dependency order, computing shared models (closure, groups,
    daily rates, converted facts) once, then the streak models. Returns one
    row per model with its row count.
    """
    published = publish_models(spark, data_dir)
    events = spark.table("headache_entries").unionByName(
        spark.table("headache_entries_extended").select(*spark.table("headache_entries").columns)
    )
    streaks = s.daily_streaks(events)
    logged = s.event_streaks_as_logged(events)
    streaks.createOrReplaceTempView("headache_daily_streaks")
    logged.createOrReplaceTempView("headache_event_streaks")
    return published.unionByName(
        _summary([("headache_daily_streaks", "view", streaks), ("headache_event_streaks", "view", logged)])
    )
