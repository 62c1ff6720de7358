"""Reporting jobs behind the dashboards: trends, cash flow, rankings, exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.io import table
from tallyfold.operators import hierarchy as h
from tallyfold.plans.marts import (
    EXPENSE,
    build_converted,
    build_daily_rates,
    build_groups,
    build_paths,
    build_spend_by_category_id,
    expenses_frame,
)
from tallyfold.plans.staging import stage_currencies, stage_transactions



def _month() -> F.Column:
    """First day of the operation's month."""
    return F.trunc(F.to_date("operation_date"), "month")


def _converted(spark: SparkSession, data_dir: str, keep_code: bool = False) -> DataFrame:
    return build_converted(
        table(spark, data_dir, "ledger_txn"),
        table(spark, data_dir, "ledger_currency"),
        table(spark, data_dir, "fx_quote"),
        keep_code=keep_code,
    )


def spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nominal and inflation-adjusted spend per family, month and reporting group."""
    e = expenses_frame(spark, data_dir)
    return e.groupBy("budget_family_id", _month().alias("month"), "category_group").agg(
        F.count("*").alias("transactions"),
        F.sum("amount_usd").alias("nominal_usd"),
        F.sum("amount_in_usd_adjusted").alias("real_usd"),
    )


def net_cashflow_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, expenses and balance in dollars per family and month."""
    c = _converted(spark, data_dir).where(F.col("operation_type").isin("INCOME", "EXPENSE"))
    income = F.coalesce(F.sum(F.when(F.col("operation_type") == "INCOME", F.col("amount_usd"))), F.lit(0.0))
    expense = F.coalesce(F.sum(F.when(F.col("operation_type") == "EXPENSE", F.col("amount_usd"))), F.lit(0.0))
    return (
        c.groupBy("budget_family_id", _month().alias("month"))
        .agg(
            income.alias("income_usd"),
            expense.alias("expense_usd"),
            F.count_if(F.col("amount_usd").isNull()).alias("unconverted"),
        )
        .select(
            "budget_family_id",
            "month",
            "income_usd",
            "expense_usd",
            (F.col("income_usd") + F.col("expense_usd")).alias("net_usd"),
            "unconverted",
        )
    )


def top_categories_per_family(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each family's ``k`` expense categories with the largest total dollar spend.

    Spend is summed per family and category first; the ranking window then
    sees one row per category, so a family's window is bounded by its number
    of categories however many transactions it holds.
    """
    cats = table(spark, data_dir, "budget_category")
    closure = h.closure_from_paths(build_paths(cats, EXPENSE))
    nodes = (
        build_groups(closure, table(spark, data_dir, "category_group_map"))
        .select(F.col("expense_category_id").alias("budget_object_id"), F.col("name").alias("category_name"))
        .distinct()
    )
    spend = (
        _converted(spark, data_dir)
        .where(F.col("operation_type") == "EXPENSE")
        .join(nodes, "budget_object_id", "inner")
        .groupBy("budget_family_id", "budget_object_id", "category_name")
        .agg(F.sum("amount_usd").alias("s"))
        .where(F.col("s").isNotNull())
        .select(
            "budget_family_id",
            F.col("budget_object_id").alias("expense_category_id"),
            "category_name",
            (-F.col("s")).alias("spend_usd"),
        )
    )
    w = Window.partitionBy("budget_family_id").orderBy(F.desc("spend_usd"), F.asc("expense_category_id"))
    return (
        spend.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("budget_family_id", "rank", "expense_category_id", "category_name", "spend_usd")
    )


def expenses_mart_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live expense transactions the expense mart drops or cannot value, with why."""
    txn = stage_transactions(table(spark, data_dir, "ledger_txn")).where(F.col("operation_type") == "EXPENSE")
    cur = stage_currencies(table(spark, data_dir, "ledger_currency")).select("currency_id", "currency_code")
    cats = table(spark, data_dir, "budget_category")
    closure = h.closure_from_paths(build_paths(cats, EXPENSE))
    nodes = (
        build_groups(closure, table(spark, data_dir, "category_group_map"))
        .select(F.col("expense_category_id").alias("budget_object_id"), F.lit(True).alias("_grouped"))
        .distinct()
    )
    daily = build_daily_rates(table(spark, data_dir, "fx_quote")).select(
        F.col("date_day").alias("_day"), "currency_code", F.col("rate").alias("_rate")
    )
    live_cur = cur.withColumn("_has_cur", F.lit(True))
    j = (
        txn.join(live_cur, "currency_id", "left")
        .join(nodes, "budget_object_id", "left")
        .withColumn("_day", F.to_date("operation_date"))
        .join(daily, ["currency_code", "_day"], "left")
    )
    reason = (
        F.when(F.col("_has_cur").isNull(), F.lit("currency_not_live"))
        .when(F.col("_grouped").isNull(), F.lit("category_not_reachable"))
        .when(
            ~F.coalesce(F.col("currency_code") == "USD", F.lit(False))
            & (F.col("_rate").isNull() | (F.col("_rate") == 0)),
            F.lit("no_rate"),
        )
    )
    return (
        j.select(F.col("transaction_id").alias("id"), "budget_family_id", "operation_date", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def spend_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of single expense sizes per group.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches across partitions, so no group is ever sorted whole;
    ``accuracy`` bounds the rank error to ``n / accuracy``.
    """
    e = expenses_frame(spark, data_dir).where(F.col("amount_usd").isNotNull())
    x = F.abs(F.col("amount_usd"))
    return e.groupBy("category_group").agg(
        F.count("*").alias("n"),
        F.percentile_approx(x, [0.5, 0.9], accuracy).alias("_p"),
    ).select("category_group", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def active_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users with live transactions per month (HyperLogLog++)."""
    txn = table(spark, data_dir, "ledger_txn").where(F.col("tombstone").isNull())
    return txn.groupBy(_month().alias("month")).agg(
        F.approx_count_distinct("user_nuid", rsd).alias("active_users"), F.count("*").alias("transactions")
    )


def currency_exposure_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spending per family and native currency, with its dollar value."""
    c = _converted(spark, data_dir, keep_code=True).where(F.col("operation_type") == "EXPENSE")
    return c.groupBy("budget_family_id", _month().alias("month"), "currency_code").agg(
        F.sum("amount").cast("decimal(26,2)").alias("native_amount"),
        F.sum("amount_usd").alias("usd_amount"),
        F.count_if(F.col("amount_usd").isNull()).alias("n_unconverted"),
    )


def monthly_spend_forecast(spark: SparkSession, data_dir: str, horizon: int = 3, window_months: int | None = None) -> DataFrame:
    """Forecast each family's monthly dollar spend for the next ``horizon`` months.

    Per family, the monthly spend series (months without spending count as
    zero, from the family's first to its last month) is fitted with a
    least-squares line over its last ``window_months`` months (all by default), using Spark's
    ``regr_slope`` / ``regr_intercept`` aggregates; the forecast extends the
    line, floored at zero. ``baseline_usd`` is the mean of the last three
    months, a naive forecast to compare against.
    Columns: ``budget_family_id, month, forecast_usd, baseline_usd,
    history_months``.
    """
    exp = _converted(spark, data_dir).where(F.col("operation_type") == "EXPENSE")
    monthly = exp.groupBy("budget_family_id", _month().alias("month")).agg(
        F.coalesce(-F.sum("amount_usd"), F.lit(0.0)).alias("spend")
    )
    bounds = monthly.groupBy("budget_family_id").agg(F.min("month").alias("m0"), F.max("month").alias("m1"))
    cal = bounds.select(
        "budget_family_id", "m1", F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    series = cal.join(monthly, ["budget_family_id", "month"], "left").select(
        "budget_family_id",
        "month",
        "m1",
        F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend"),
        F.months_between("month", "m1").cast("int").alias("x"),
    )
    recent = series if window_months is None else series.where(F.col("x") > -window_months)
    fit = recent.groupBy("budget_family_id", "m1").agg(
        F.regr_slope("spend", "x").alias("slope"),
        F.regr_intercept("spend", "x").alias("intercept"),
        F.avg(F.when(F.col("x") > -3, F.col("spend"))).alias("baseline_usd"),
        F.count("*").alias("history_months"),
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    line = F.coalesce(F.col("intercept") + F.col("slope") * F.col("k"), F.col("baseline_usd"))
    return steps.select(
        "budget_family_id",
        F.add_months("m1", F.col("k")).alias("month"),
        F.greatest(line, F.lit(0.0)).alias("forecast_usd"),
        "baseline_usd",
        "history_months",
    )


def savings_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family and month, the share of dollar income not spent.

    Built on the monthly cash flow: ``savings_rate = net_usd / income_usd``,
    only for months with positive income (a rate is meaningless otherwise).
    """
    flow = net_cashflow_by_month(spark, data_dir)
    return flow.where(F.col("income_usd") > 0).select(
        "budget_family_id",
        "month",
        "income_usd",
        "expense_usd",
        (F.col("net_usd") / F.col("income_usd")).alias("savings_rate"),
    )


def category_budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend of each budgeted expense category, with all below it, against its budget.

    The budget set last counts. Refunds lower the spend; a negative variance means overspending. Budgets
    of categories that no live root reaches stay, without spend.
    """
    month = F.trunc("month", "month")
    newest = F.max(F.struct("set_at", "id", "budget_family_id", "amount")).alias("b")
    budgets = table(spark, data_dir, "category_budget").groupBy("category_id", month.alias("month")).agg(newest)
    closure = h.closure_from_paths(build_paths(table(spark, data_dir, "budget_category"), EXPENSE))
    names = closure.where(F.col("ancestor_id") == h.ROOT_ID).select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    converted = build_converted(*(table(spark, data_dir, t) for t in ("ledger_txn", "ledger_currency", "fx_quote")))
    spend = build_spend_by_category_id(converted, closure).select("category_id", F.to_date("oper_month").alias("month"), "transactions", "amount_usd")
    budget = F.col("b.amount") / 100
    spent = F.when(F.col("category_name").isNotNull(), F.when(F.col("transactions").isNull(), 0.0).otherwise(0 - F.col("amount_usd")))
    return (
        budgets.join(names, "category_id", "left")
        .join(spend, ["category_id", "month"], "left")
        .select("category_id", "month", "b.budget_family_id", "category_name", budget.alias("budget_usd"), spent.alias("spent_usd"))
        .withColumn("variance_usd", F.col("budget_usd") - F.col("spent_usd"))
        .withColumn("used_share", F.when(F.col("budget_usd") != 0, F.col("spent_usd") / F.col("budget_usd")))
    )
