"""What a ledger load does to past months, worked out from the changed transactions alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.io import bounded_broadcast, checkpointed, table
from tallyfold.operators import changes as ch
from tallyfold.plans import marts
from tallyfold.plans.ledger import LOAD_TIME, current_batch

#: A transaction counts once in each family and month that it belongs to.
PLACE = ["budget_family_id", "month"]


def expense_amounts(txn: DataFrame, currencies: DataFrame, daily: DataFrame) -> DataFrame:
    """``transaction_id, budget_family_id, month, amount_usd`` of live expenses; amounts are exact decimals."""
    spent = marts.convert_currency_frame(txn, currencies, daily).where(F.col("operation_type") == "EXPENSE")
    month, amount = F.trunc(F.to_date("operation_date"), "month"), F.col("amount_usd").cast("decimal(28,10)")
    return spent.select("transaction_id", "budget_family_id", month.alias("month"), amount.alias("amount_usd"))


def monthly_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """``added, removed, revised`` and the signed ``difference`` per family and month between two sets of expenses.

    A transaction that moves to another family or month is removed there and added here.
    """
    old = before.select("transaction_id", *PLACE, F.struct("amount_usd").alias("old"))
    new = after.select("transaction_id", *PLACE, F.struct("amount_usd").alias("new"))
    both = old.join(new, ["transaction_id", *PLACE], "full")
    there = F.col("old").isNotNull() & F.col("new").isNotNull()
    none = F.lit(0).cast("decimal(28,10)")
    return both.groupBy(*PLACE).agg(
        F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(there & ~F.col("old.amount_usd").eqNullSafe(F.col("new.amount_usd"))).alias("revised"),
        F.sum(F.coalesce("new.amount_usd", none) - F.coalesce("old.amount_usd", none)).alias("difference"),
    )


def load_impact_by_month(spark: SparkSession, data_dir: str, at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Months that the current change batch restates, with their expenses in dollars before and after.

    Only transactions that the batch names are converted on both sides. The months' other expenses are read
    once, for the totals, and no other month is read at all.
    """
    stored, currencies = table(spark, data_dir, "ledger_txn"), table(spark, data_dir, "ledger_currency")
    _, batch = current_batch(spark, data_dir, at)
    flags = checkpointed(ch.compact(batch.where(F.col("change_object_type") == "TRANSACTION")))
    touched = stored.join(bounded_broadcast(flags.select(F.col("object_id").alias("id"))), "id", "left_semi")
    applied = ch.apply_changes(touched, flags, table(spark, data_dir, "ledger_txn_fetch"), at)
    daily = checkpointed(marts.build_daily_rates(table(spark, data_dir, "fx_quote")))

    found = monthly_differences(expense_amounts(touched, currencies, daily), expense_amounts(applied, currencies, daily))
    found = checkpointed(found.where("added + removed + revised > 0"))
    month = F.trunc(F.to_date("operation_date"), "month")
    restated = stored.withColumn("month", month).join(bounded_broadcast(found.select(*PLACE)), PLACE, "left_semi").drop("month")
    totals = expense_amounts(restated, currencies, daily).groupBy(*PLACE).agg(F.sum("amount_usd").alias("total"))
    total = F.coalesce("total", F.lit(0).cast("decimal(38,10)"))
    return found.join(totals, PLACE, "left").select(
        *PLACE,
        "added",
        "removed",
        "revised",
        total.cast("double").alias("expense_before_usd"),
        (total + F.col("difference")).cast("double").alias("expense_after_usd"),
        F.round("difference", 2).cast("decimal(18,2)").alias("change_usd"),
    )
