"""The warehouse's intermediate models and marts, as jobs over landed tables.

Dependency order (each step is a DataFrame function of the ones before):

    fx_quote -> cross rates -> daily rates ----------------+
    ledger_txn + ledger_currency -> staged, with code -----+-> amounts in USD
    budget_category -> forest walk -> closure -> groups -> levels
    cpi_point -> stored index -> inflation factors
    amounts in USD + levels + factors -> expenses mart
    amounts in USD + closure + groups -> expenses by month mart

Every public function here takes ``(spark, data_dir)`` and returns a
DataFrame; the ``build_*`` helpers take DataFrames so jobs can share them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.money import month_start
from tallyfold.io import bounded_broadcast, state_root, stored_once, table, version_paths, write_next
from tallyfold.operators import cpi as cpi_ops
from tallyfold.operators import hierarchy as h
from tallyfold.operators import rates as r
from tallyfold.operators.currency import CONVERTED_COLUMNS, attach_currency, convert_currency
from tallyfold.plans.staging import stage_currencies, stage_transactions

EXPENSE = "EXPENSE_CATEGORY"
INCOME = "INCOME_SOURCE"
LEVEL_COLUMNS = [f"cat_lev{i}_name" for i in range(1, h.LEVELS + 1)]
# Tasks that write one month of a published mart.
MONTH_TASKS = 8

EXPENSES_COLUMNS = CONVERTED_COLUMNS + [
    "amount_in_usd_adjusted",
    "category_name",
    "category_group",
    "category_depth",
    *LEVEL_COLUMNS,
    "value",
]


# --- building blocks over DataFrames -------------------------------------


def build_daily_rates(quotes: DataFrame, extend_to: dt.date | None = None) -> DataFrame:
    return r.daily_rates(r.cross_rates(quotes), extend_to=extend_to)


def convert_currency_frame(txn: DataFrame, currencies: DataFrame, daily: DataFrame, keep_code: bool = False) -> DataFrame:
    """Live transactions with a live currency, in dollars, given daily rates."""
    staged = attach_currency(stage_transactions(txn), stage_currencies(currencies))
    keep = CONVERTED_COLUMNS + (["currency_code", "amount"] if keep_code else [])
    return convert_currency(staged, daily, keep=keep)


def build_converted(txn: DataFrame, currencies: DataFrame, quotes: DataFrame, keep_code: bool = False) -> DataFrame:
    return convert_currency_frame(txn, currencies, build_daily_rates(quotes), keep_code)


def build_paths(categories: DataFrame, object_type: str) -> DataFrame:
    return h.walk_forest(h.live_nodes(categories, object_type))


def build_groups(closure: DataFrame, mapping: DataFrame) -> DataFrame:
    return h.inherit_group(closure, mapping)


def publish_partitioned(df: DataFrame, root: str, month_col: str, spread_col: str) -> DataFrame:
    """Write ``df`` as the next version of a table partitioned by month, and return it read back.

    Rows are dealt out by month and a few buckets of ``spread_col``, so that a
    busy month is written by several tasks and no month by all of them.
    """
    month = F.date_format(F.col(month_col), "yyyy-MM")
    spread = F.pmod(F.xxhash64(spread_col), F.lit(MONTH_TASKS))
    return write_next(df.withColumn("_month", month).repartition("_month", spread), root, partition_by=["_month"]).select(*df.columns)


def published_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The newest complete version of a published mart, ``expenses`` or ``expenses_by_month``."""
    paths = version_paths(spark, mart_root(spark, data_dir, name))
    return spark.read.parquet(paths[max(paths)]).drop("_month") if paths else None


def mart_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder with the versions of one published mart."""
    return state_root(spark, f"mart_{name}", data_dir)


# --- queries over landed tables ------------------------------------------


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored quote as units of its currency per one US dollar."""
    return r.cross_rates(table(spark, data_dir, "fx_quote"))


def daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dollar rates forward-filled to every day between first and last quote."""
    return build_daily_rates(table(spark, data_dir, "fx_quote"))


def daily_rates_extended(spark: SparkSession, data_dir: str, extend_to: dt.date = dt.date(2022, 12, 31)) -> DataFrame:
    """Daily rates carried past the last quote through ``extend_to``."""
    return build_daily_rates(table(spark, data_dir, "fx_quote"), extend_to=extend_to)


def crypto_rates_inverted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar-based quotes (dollars per coin) restated as coins per dollar."""
    return r.inverted_quotes(table(spark, data_dir, "fx_quote"))


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of more than three days without a quote, per currency."""
    return r.quote_gaps(r.cross_rates(table(spark, data_dir, "fx_quote")))


def monthly_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly level and volatility of each daily per-dollar rate."""
    return r.monthly_rate_stats(build_daily_rates(table(spark, data_dir, "fx_quote")))


def convert_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live transaction with a live currency, in US dollars."""
    return build_converted(
        table(spark, data_dir, "ledger_txn"),
        table(spark, data_dir, "ledger_currency"),
        table(spark, data_dir, "fx_quote"),
    )


def expense_category_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per live, reachable expense category and each ancestor."""
    return h.closure_from_paths(build_paths(table(spark, data_dir, "budget_category"), EXPENSE))


def income_source_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per live, reachable income source and each ancestor."""
    return h.closure_from_paths(build_paths(table(spark, data_dir, "budget_category"), INCOME))


def category_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting group of each reachable expense category, inherited upward."""
    closure = expense_category_closure(spark, data_dir)
    return build_groups(closure, table(spark, data_dir, "category_group_map"))


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grouped expense category flattened to ancestor names by level."""
    paths = build_paths(table(spark, data_dir, "budget_category"), EXPENSE)
    groups = build_groups(h.closure_from_paths(paths), table(spark, data_dir, "category_group_map"))
    return h.flatten_levels(paths, groups)


def all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both live category trees as one table of ids, names, parents and kinds."""
    cats = table(spark, data_dir, "budget_category")
    return (
        cats.where(F.col("tombstone").isNull() & F.col("object_type").isin(EXPENSE, INCOME))
        .select(
            F.col("id").alias("category_id"),
            F.col("name").alias("category_name"),
            "parent_id",
            "object_type",
        )
        .distinct()
    )


def unreachable_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live categories no chain of live parents connects to a root, with why."""
    cats = table(spark, data_dir, "budget_category")
    out = None
    for kind in (EXPENSE, INCOME):
        closure = h.closure_from_paths(build_paths(cats, kind))
        ids = closure.where(F.col("ancestor_id") == h.ROOT_ID).select("id")
        part = h.unreachable_nodes(cats, ids, kind)
        out = part if out is None else out.unionByName(part)
    return out


def category_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descendant count and subtree height of each reachable expense category."""
    return h.subtree_sizes(expense_category_closure(spark, data_dir))


def stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly price index as the load stores it (latest fetch per key)."""
    return cpi_ops.load_index(table(spark, data_dir, "cpi_point"))


def inflation_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly all-items price level relative to the newest month."""
    return cpi_ops.inflation_factors(stored_index(spark, data_dir))


def build_expenses(
    converted: DataFrame, levels: DataFrame, factors: DataFrame
) -> DataFrame:
    """Expense rows with category levels and inflation-adjusted dollars."""
    exp = converted.where(F.col("operation_type") == "EXPENSE")
    lv = levels.select(
        F.col("expense_category_id").alias("budget_object_id"),
        "category_name",
        "category_group",
        F.col("depth").alias("category_depth"),
        *LEVEL_COLUMNS,
    )
    fac = bounded_broadcast(factors.select(F.col("month").alias("_m"), "value"), 100_000)
    joined = exp.join(lv, "budget_object_id", "inner").withColumn(
        "_m", month_start("operation_date")
    )
    return (
        joined.join(fac, "_m", "left")
        .withColumn("amount_in_usd_adjusted", F.col("amount_usd") / F.col("value"))
        .select(*EXPENSES_COLUMNS)
    )


def expenses_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expense mart's rows, not yet written."""
    cats = table(spark, data_dir, "budget_category")
    paths = build_paths(cats, EXPENSE)
    groups = build_groups(h.closure_from_paths(paths), table(spark, data_dir, "category_group_map"))
    levels = h.flatten_levels(paths, groups)
    converted = build_converted(
        table(spark, data_dir, "ledger_txn"),
        table(spark, data_dir, "ledger_currency"),
        table(spark, data_dir, "fx_quote"),
    )
    return build_expenses(converted, levels, inflation_factors(spark, data_dir))


def expenses_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the expense mart, partitioned by operation month."""
    return publish_partitioned(
        expenses_frame(spark, data_dir), mart_root(spark, data_dir, "expenses"), "operation_date", "transaction_id"
    )


def build_expenses_by_month(converted: DataFrame, closure: DataFrame, groups: DataFrame) -> DataFrame:
    """Monthly absolute spend of every category's subtree, per family.

    Facts are summed per family, month and category *before* the fan-out to
    ancestors, so the join multiplies aggregates, not transactions.
    """
    month = month_start("operation_date")
    pre = converted.groupBy(
        "budget_family_id", month.alias("oper_month"), F.col("budget_object_id").alias("node_id")
    ).agg(F.sum(F.abs("amount_usd")).alias("s"))
    return (
        pre.join(h.subtree_labels(closure, groups), "node_id")
        .groupBy("budget_family_id", "oper_month", "category_name", "category_depth")
        .agg(F.sum(F.col("s") * F.col("copies")).alias("amount_in_usd"))
    )


def expenses_by_month_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    cats = table(spark, data_dir, "budget_category")
    closure = h.closure_from_paths(build_paths(cats, EXPENSE))
    groups = build_groups(closure, table(spark, data_dir, "category_group_map"))
    converted = build_converted(
        table(spark, data_dir, "ledger_txn"),
        table(spark, data_dir, "ledger_currency"),
        table(spark, data_dir, "fx_quote"),
    )
    return build_expenses_by_month(converted, closure, groups)


def expenses_by_month_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly subtree spend mart, partitioned by month."""
    return publish_partitioned(
        expenses_by_month_frame(spark, data_dir),
        mart_root(spark, data_dir, "expenses_by_month"),
        "oper_month",
        "budget_family_id",
    )


def both_marts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Rows of the expense mart and of the monthly mart; the forest is walked and amounts are converted once for both."""
    paths = build_paths(table(spark, data_dir, "budget_category"), EXPENSE)
    closure = h.closure_from_paths(paths)
    groups = stored_once(build_groups(closure, table(spark, data_dir, "category_group_map")), "category_groups")
    converted = build_converted(
        table(spark, data_dir, "ledger_txn"),
        table(spark, data_dir, "ledger_currency"),
        table(spark, data_dir, "fx_quote"),
    )
    converted = stored_once(converted, "dollar_transactions")
    expenses = build_expenses(converted, h.flatten_levels(paths, groups), inflation_factors(spark, data_dir))
    return expenses, build_expenses_by_month(converted, closure, groups)


def _subtree_rollup(converted: DataFrame, bridge: DataFrame, keys: list[str], month_name: str, month: F.Column) -> DataFrame:
    pre = converted.groupBy(
        "budget_family_id", month.alias(month_name), F.col("budget_object_id").alias("node_id")
    ).agg(F.sum("amount_usd").alias("s"), F.count("*").alias("n"))
    return (
        pre.join(bridge, "node_id", "inner")
        .groupBy(*keys)
        .agg(F.sum("n").alias("transactions"), F.sum("s").alias("amount_usd"))
    )


def expenses_by_category_id_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly signed spend of each category's subtree, keyed by category id."""
    closure = h.closure_from_paths(build_paths(table(spark, data_dir, "budget_category"), EXPENSE))
    converted = build_converted(
        table(spark, data_dir, "ledger_txn"),
        table(spark, data_dir, "ledger_currency"),
        table(spark, data_dir, "fx_quote"),
    )
    return build_spend_by_category_id(converted, closure)


def build_spend_by_category_id(converted: DataFrame, closure: DataFrame) -> DataFrame:
    """Monthly signed spend of each category's subtree; summed per category before it fans out to ancestors."""
    bridge = h.self_inclusive_closure(closure)
    converted = converted.where(F.col("operation_type") == "EXPENSE")
    month = month_start("operation_date")
    pre = converted.groupBy(month.alias("oper_month"), F.col("budget_object_id").alias("node_id")).agg(
        F.sum("amount_usd").alias("s"), F.count("*").alias("n")
    )
    return (
        pre.join(bridge, "node_id", "inner")
        .groupBy("category_id", "oper_month", "category_name", "category_depth")
        .agg(F.sum("n").alias("transactions"), F.sum("s").alias("amount_usd"))
        .select("category_id", "oper_month", "category_name", "category_depth", "transactions", "amount_usd")
    )


def income_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly income of every income source's subtree, per family."""
    cats = table(spark, data_dir, "budget_category")
    closure = h.closure_from_paths(build_paths(cats, INCOME))
    bridge = h.self_inclusive_closure(closure).drop("category_id")
    converted = build_converted(
        table(spark, data_dir, "ledger_txn"),
        table(spark, data_dir, "ledger_currency"),
        table(spark, data_dir, "fx_quote"),
    ).where(F.col("operation_type") == "INCOME")
    month = F.trunc(F.to_date("operation_date"), "month")
    return _subtree_rollup(
        converted, bridge, ["budget_family_id", "month", "category_name", "category_depth"], "month", month
    ).select("budget_family_id", "month", "category_name", "category_depth", "transactions", "amount_usd")
