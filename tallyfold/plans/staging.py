"""Staged views over the raw tables: live rows, renamed keys, typed values.

Each ``stage_*`` function takes the raw DataFrame(s) and returns the staged
one; the ``*_view`` functions of ``(spark, data_dir)`` read the raw tables
first, so a caller can run any staged view straight from landed Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.money import local_to_utc, minor_to_major
from tallyfold.io import table

STAGED_TXN_COLUMNS = [
    "transaction_id",
    "budget_object_id",
    "user_id",
    "budget_family_id",
    "is_loan_transfer",
    "operation_date",
    "currency_id",
    "operation_type",
    "account_id",
    "amount",
    "comment",
    "group_id",
]


def live(df: DataFrame) -> DataFrame:
    """Rows that are not tombstoned. ``is_hidden`` is deliberately not filtered."""
    return df.where(F.col("tombstone").isNull())


def stage_transactions(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Live transactions with renamed keys, amounts in major units and UTC times."""
    return live(raw).select(
        F.col("id").alias("transaction_id"),
        "budget_object_id",
        F.col("user_nuid").alias("user_id"),
        "budget_family_id",
        "is_loan_transfer",
        local_to_utc("operation_date", tz).alias("operation_date"),
        "currency_id",
        "operation_type",
        "account_id",
        minor_to_major("amount").alias("amount"),
        "comment",
        "group_id",
    )


def stage_currencies(raw: DataFrame) -> DataFrame:
    """Live currencies, key renamed to ``currency_id``; hidden ones kept."""
    return live(raw).select(
        F.col("id").alias("currency_id"),
        "user_name",
        "currency_code",
        "exchange_rate",
        "budget_family_id",
        "is_default",
        "is_autoupdate",
        "is_hidden",
    )


def stage_categories(raw: DataFrame, object_type: str, id_name: str) -> DataFrame:
    """Live categories of one object type, key renamed; reachable or not."""
    return (
        live(raw)
        .where(F.col("object_type") == object_type)
        .select(
            F.col("id").alias(id_name),
            "parent_id",
            "budget_family_id",
            "object_type",
            "name",
            "is_hidden",
            "sort",
        )
    )


def stage_accounts(raw: DataFrame) -> DataFrame:
    """Live accounts, hidden ones too."""
    return live(raw).drop("last_modified", "tombstone")


def stage_tags(raw: DataFrame) -> DataFrame:
    """Live tags, key renamed to ``tag_id``; hidden ones and those without a live parent are kept."""
    return live(raw).withColumnRenamed("id", "tag_id").drop("last_modified", "tombstone")


def stage_change_log(raw: DataFrame) -> DataFrame:
    """The change log as landed, repeats kept, without its load stamp."""
    return raw.select("revision_id", "action_type", "change_object_type", "object_id", "date")


def stage_quotes(raw: DataFrame) -> DataFrame:
    """Stored quotes with the key named ``x_change_rate_id``."""
    return raw.select(
        F.col("id").alias("x_change_rate_id"), "ts", "base_currency_code", "currency_code", "rate"
    )


# --- views straight from landed tables -----------------------------------


def stage_transactions_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged live transactions (times already UTC wall-clock)."""
    return stage_transactions(table(spark, data_dir, "ledger_txn"))


def transactions_local_to_utc_view(spark: SparkSession, data_dir: str, tz: str = "America/New_York") -> DataFrame:
    """Staged transactions whose operation times were entered in ``tz``, in UTC."""
    return stage_transactions(table(spark, data_dir, "ledger_txn"), tz=tz)


def stage_currencies_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged live currencies."""
    return stage_currencies(table(spark, data_dir, "ledger_currency"))


def stage_expense_categories_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged live expense categories."""
    return stage_categories(table(spark, data_dir, "budget_category"), "EXPENSE_CATEGORY", "expense_category_id")


def stage_income_sources_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged live income sources."""
    return stage_categories(table(spark, data_dir, "budget_category"), "INCOME_SOURCE", "income_source_id")


def stage_change_log_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged change log."""
    return stage_change_log(table(spark, data_dir, "ledger_change"))


def stage_accounts_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged live accounts."""
    return stage_accounts(table(spark, data_dir, "ledger_account"))


def stage_tags_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged live tags."""
    return stage_tags(table(spark, data_dir, "ledger_tag"))
