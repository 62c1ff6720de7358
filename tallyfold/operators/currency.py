"""Currency conversion of ledger facts with daily per-dollar rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.io import bounded_broadcast
from tallyfold.operators.rates import TARGET

# Daily rates are currencies x calendar days; a generous bound still fits a
# broadcast comfortably (a few dozen bytes per row, under 100 MB).
DAILY_RATE_ROWS = 2_000_000

CONVERTED_COLUMNS = [
    "transaction_id",
    "budget_object_id",
    "user_id",
    "budget_family_id",
    "is_loan_transfer",
    "operation_date",
    "operation_type",
    "account_id",
    "amount_usd",
    "comment",
    "group_id",
]


def attach_currency(staged: DataFrame, currencies: DataFrame) -> DataFrame:
    """Inner-join staged facts to live staged currencies; adds ``currency_code``.

    A fact whose currency is missing or tombstoned disappears, as the marts
    expect. The currency table grows with the ledger, so the join strategy is
    left to the optimizer (AQE turns it into a broadcast when small, and
    splits a skewed currency key otherwise).
    """
    cur = currencies.select("currency_id", "currency_code")
    return staged.join(cur, "currency_id", "inner")


def convert_currency(
    with_code: DataFrame,
    daily: DataFrame,
    target: str = TARGET,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``amount_usd``: the amount itself for ``target``, else amount / daily rate.

    ``with_code`` carries ``amount`` (decimal major units), ``currency_code``
    and ``operation_date``. The rate is the one of the operation's calendar
    day; no rate, or a zero rate, gives NULL. The quotient is computed in
    decimal arithmetic and returned as a double.
    """
    rates = bounded_broadcast(
        daily.select(
            F.col("date_day").alias("_day"), F.col("currency_code").alias("_code"), F.col("rate").alias("_rate")
        ),
        DAILY_RATE_ROWS,
    )
    facts = with_code.withColumn("_day", F.to_date("operation_date"))
    joined = facts.join(
        rates,
        (facts["_day"] == rates["_day"]) & (facts["currency_code"] == rates["_code"]),
        "left",
    )
    amount_usd = (
        F.when(F.col("currency_code") == F.lit(target), F.col("amount").cast("double"))
        .when(F.col("_rate") != 0, (F.col("amount") / F.col("_rate")).cast("double"))
    )
    cols = keep if keep is not None else CONVERTED_COLUMNS
    return joined.withColumn("amount_usd", amount_usd).select(*cols)
