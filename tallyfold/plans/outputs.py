"""Stored outputs under stable names, as a dashboard or a notebook reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.io import commit, committed_tables, read_committed, state_root, table
from tallyfold.operators.diary import POLL_FIELDS
from tallyfold.operators.mutations import conform_transactions
from tallyfold.plans import marts
from tallyfold.schemas import TXN_PAYLOAD_COLUMNS


def _root(spark: SparkSession, data_dir: str) -> str:
    return state_root(spark, "outputs", data_dir)


def build_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All stored outputs by name: both marts, checked payloads, and each diary's landed answers."""
    entries = table(spark, data_dir, "diary_entry")
    expenses, by_month = marts.both_marts(spark, data_dir)
    fetched = conform_transactions(table(spark, data_dir, "ledger_txn_fetch"), TXN_PAYLOAD_COLUMNS)
    return {
        "expenses_mart": expenses,
        "expenses_by_month_mart": by_month,
        "conform_fetched_transactions": fetched.where("valid").drop("valid", "reason"),
        **{poll: entries.where(F.col("poll_name") == poll) for poll in POLL_FIELDS},
    }


def publish(spark: SparkSession, data_dir: str, outputs: dict[str, DataFrame]) -> None:
    """Store outputs under their names; readers get all of them at once, and others stay as they are."""
    newest, _ = committed_tables(spark, _root(spark, data_dir))
    commit(spark, _root(spark, data_dir), newest + 1, outputs)


def published_output(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The newest complete version of one output."""
    found = read_committed(spark, _root(spark, data_dir), name)
    if found is None:
        raise KeyError(f"no output named {name} has been published")
    return found


def published_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of all published outputs."""
    return sorted({part["name"] for part in committed_tables(spark, _root(spark, data_dir))[1]})


def published_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every output, and again as the next refresh does, then count what readers get by name."""
    for _ in range(2):
        publish(spark, data_dir, build_outputs(spark, data_dir))
    out = None
    for name in published_names(spark, data_dir):
        rows = published_output(spark, data_dir, name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("name"), "row_count")
        out = rows if out is None else out.unionByName(rows)
    return out
