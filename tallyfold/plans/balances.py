"""What families own: balances of accounts, net worth, and amounts at the rate of their exact time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.io import table
from tallyfold.operators.asof import in_force
from tallyfold.operators.currency import attach_currency
from tallyfold.operators.rates import TARGET, cross_rates
from tallyfold.plans.marts import build_daily_rates
from tallyfold.plans.staging import stage_accounts, stage_currencies, stage_transactions

#: The day of the newest balance; its month is the last one of every statement.
AS_OF = dt.date(2022, 12, 15)


def month_end_balances(staged: DataFrame, keys: list[str], last_month: dt.date) -> DataFrame:
    """``keys, month, transactions, change, balance`` for every month from a key's first one to ``last_month``.

    Transactions are summed per key and month before anything is ordered, so a busy account brings one row
    a month to its window. Quiet months repeat the balance before them.
    """
    last = F.lit(last_month.replace(day=1))
    month = F.trunc("operation_date", "month")
    active = staged.groupBy(*keys, month.alias("since")).agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("change"))
    active = active.where(F.col("since") <= last)
    by_month = Window.partitionBy(*keys).orderBy("since")
    held = active.withColumn("balance", F.sum("change").over(by_month)).withColumn(
        "until", F.coalesce(F.add_months(F.lead("since").over(by_month), -1), last)
    )
    months = held.withColumn("month", F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))))
    quiet = F.col("month") != F.col("since")
    return months.select(
        *keys,
        "month",
        F.when(quiet, 0).otherwise(F.col("transactions")).cast("bigint").alias("transactions"),
        F.when(quiet, 0).otherwise(F.col("change")).cast("decimal(20,2)").alias("change"),
        F.col("balance").cast("decimal(20,2)").alias("balance"),
    )


def account_balances_by_month(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Month-end balance of every account in each of its currencies, with the account's name if it is live."""
    staged = stage_transactions(table(spark, data_dir, "ledger_txn"))
    balances = month_end_balances(staged, ["budget_family_id", "account_id", "currency_id"], as_of)
    names = stage_accounts(table(spark, data_dir, "ledger_account")).select(F.col("id").alias("account_id"), F.col("name").alias("account_name"))
    return balances.join(names, "account_id", "left").select(
        "budget_family_id", "account_id", "currency_id", "month", "account_name", "transactions", "change", "balance"
    )


def net_worth_by_month(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Dollar value of all balances of a family at each month's end, and how many currencies have none.

    Balances are valued at the rate of the month's last day, those of the last month at that of ``as_of``.
    """
    staged = stage_transactions(table(spark, data_dir, "ledger_txn"))
    held = month_end_balances(staged, ["budget_family_id", "currency_id"], as_of)
    codes = stage_currencies(table(spark, data_dir, "ledger_currency")).select("currency_id", "currency_code")
    daily = build_daily_rates(table(spark, data_dir, "fx_quote"))
    held = held.join(codes, "currency_id", "left").withColumn("date_day", F.least(F.last_day("month"), F.lit(as_of)))
    value = F.when(F.col("currency_code") == TARGET, F.col("balance").cast("double")).when(
        F.col("rate") != 0, (F.col("balance") / F.col("rate")).cast("double")
    )
    return (
        held.join(daily, ["date_day", "currency_code"], "left")
        .groupBy("budget_family_id", "month")
        .agg(
            F.sum(value).alias("net_worth_usd"),
            F.count(F.lit(1)).alias("currencies"),
            F.count_if(value.isNull()).alias("unvalued"),
        )
    )


def transactions_at_spot_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live transactions in dollars at the quote in force at their exact time, with the age of that quote.

    Old quotes show which dollar amounts rest on stale rates. Dollars need no quote.
    """
    staged = stage_transactions(table(spark, data_dir, "ledger_txn")).select("transaction_id", "currency_id", "operation_date", "amount")
    coded = attach_currency(staged, stage_currencies(table(spark, data_dir, "ledger_currency"))).drop("currency_id")
    quotes = cross_rates(table(spark, data_dir, "fx_quote")).select("currency_code", "ts", "quote_id", "usd_quote_id", "rate")
    dollars = F.col("currency_code").eqNullSafe(TARGET)
    found = in_force(coded, quotes, "currency_code", "operation_date", "ts").withColumn("in_force", F.when(~dollars, F.col("in_force")))
    rate, age = F.col("in_force.rate"), F.col("operation_date") - F.col("in_force.ts")
    return found.select(
        "transaction_id",
        "currency_code",
        "operation_date",
        F.col("in_force.ts").alias("quote_ts"),
        rate.alias("rate"),
        (F.extract(F.lit("DAY"), age).cast("bigint") * 24 + F.extract(F.lit("HOUR"), age)).alias("quote_age_hours"),
        F.when(dollars, F.col("amount").cast("double")).when(rate != 0, (F.col("amount") / rate).cast("double")).alias("amount_usd"),
    )
