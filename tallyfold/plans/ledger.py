"""Ledger loading jobs: cursor, compaction, apply, full and incremental loads.

Stored state lives under the session's shared folder, one version folder per
revision cursor (``v=<cursor>``), holding the transaction table as of that
cursor. The cursor therefore advances together with the data it covers: a
state is current only once its folder is completely written, and a stop in
the middle of a load leaves the previous version current. Each applied batch
of changes is also appended to the stored change log, one folder per cursor,
so replaying a batch replaces its folder instead of duplicating it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.money import ntz_lit
from tallyfold.io import read_current, state_root, table, version_paths, versions, write_next
from tallyfold.operators import changes as ch
from tallyfold.schemas import LEDGER_CHANGE, LEDGER_TXN, TXN_PAYLOAD_COLUMNS

LOAD_TIME = dt.datetime(2022, 12, 15, 3, 0)
TXN_COLUMNS = LEDGER_TXN.fieldNames()


def _versions_root(spark: SparkSession, data_dir: str) -> str:
    return state_root(spark, "ledger_txn", data_dir)


def _log_root(spark: SparkSession, data_dir: str) -> str:
    return state_root(spark, "ledger_change_log", data_dir)


def current_batch(spark: SparkSession, data_dir: str, at: dt.datetime = LOAD_TIME) -> tuple[int, DataFrame]:
    """The stored cursor (landed before ``at``) and the distinct changes after it."""
    log = table(spark, data_dir, "ledger_change")
    cursor = ch.stored_cursor(log, at)
    return cursor, ch.changes_since(log, cursor)


def changes_since_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct changes newer than the stored cursor, with the cursor to advance to."""
    _, batch = current_batch(spark, data_dir)
    nxt = batch.agg(F.max("revision_id")).first()[0]
    if nxt is not None:  # the cursor is the version of the changes that it covers
        write_next(batch.select(*LEDGER_CHANGE.fieldNames()), state_root(spark, "selected_changes", data_dir), version=int(nxt))
    return batch.select(*LEDGER_CHANGE.fieldNames(), F.lit(nxt).cast("bigint").alias("next_cursor"))


def compact_ledger_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current batch reduced to one flag set per changed object."""
    _, batch = current_batch(spark, data_dir)
    return ch.compact(batch)


def apply_ledger_changes(spark: SparkSession, data_dir: str, at: dt.datetime = LOAD_TIME) -> DataFrame:
    """The transaction table after applying the current batch with fetched payloads."""
    _, batch = current_batch(spark, data_dir, at)
    flags = ch.compact(batch.where(F.col("change_object_type") == "TRANSACTION"))
    return ch.apply_changes(
        table(spark, data_dir, "ledger_txn"), flags, table(spark, data_dir, "ledger_txn_fetch"), at
    ).select(*TXN_COLUMNS)


def ledger_load_mode(spark: SparkSession, data_dir: str, at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Full or incremental: full without a cursor or when the newest load is 30+ days old."""
    return ch.load_mode(table(spark, data_dir, "ledger_change"), at, 30)


def full_reload(snapshot: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """A complete source snapshot as the new stored table: every row live, one load stamp."""
    return snapshot.select(
        *[F.col(c) for c in TXN_PAYLOAD_COLUMNS],
        ntz_lit(loaded_at).alias("last_modified"),
        F.lit(None).cast("timestamp_ntz").alias("tombstone"),
    )


def ledger_full_load(spark: SparkSession, data_dir: str, at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Reload the transaction table from the source's complete snapshot.

    The snapshot is the source's current records: every stored transaction
    that is live, with the payload the source returns for ids it was asked
    about. The new state is written to its own folder before it becomes
    current, so a failed reload never leaves an empty table. (When the
    scheduled load itself decides on a full reload, the reload becomes the
    stored state that later incremental loads continue from.)
    """
    return full_load_into(spark, data_dir, state_root(spark, "ledger_txn_full", data_dir), at)


def full_load_into(spark: SparkSession, data_dir: str, root: str, at: dt.datetime) -> DataFrame:
    """Write the source's live transactions as the newest state, also where no revision is newer than the last load's."""
    _, batch = current_batch(spark, data_dir, at)
    deleted = ch.compact(batch.where(F.col("change_object_type") == "TRANSACTION")).where("is_deleted").select(F.col("object_id").alias("id"), "is_new")
    fetched = ch.latest_payloads(table(spark, data_dir, "ledger_txn_fetch")).select(*TXN_PAYLOAD_COLUMNS)
    txn = table(spark, data_dir, "ledger_txn").where(F.col("tombstone").isNull())
    kept = txn.select(*TXN_PAYLOAD_COLUMNS).join(fetched.select("id").unionByName(deleted.select("id")), "id", "left_anti")
    # The source still has a deleted transaction only if it was created anew.
    snapshot = kept.unionByName(fetched.join(deleted.where("not is_new").select("id"), "id", "left_anti"))
    cursor = table(spark, data_dir, "ledger_change").agg(F.max("revision_id")).first()[0]
    state = full_reload(snapshot, at).select(*TXN_COLUMNS)
    return write_next(state, root, version=int(cursor or 0), again=True).select(*TXN_COLUMNS)


def stored_change_log(spark: SparkSession, log_root: str) -> DataFrame:
    """The distinct changes that earlier loads have applied."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(log_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = [x.getPath().toString() for x in fs.listStatus(root)] if fs.exists(root) else []
    paths = [p for b in batches for p in version_paths(spark, b).values()]
    log = spark.read.schema(LEDGER_CHANGE).parquet(*paths) if paths else spark.createDataFrame([], LEDGER_CHANGE)
    return log.distinct()


def incremental_step(
    spark: SparkSession,
    stored: DataFrame,
    batch: DataFrame,
    payloads: DataFrame,
    at: dt.datetime,
    txn_root: str,
    log_root: str,
) -> tuple[int | None, DataFrame]:
    """Apply one batch to ``stored``: write the next state and the log batch.

    Returns the new cursor (None for an empty batch) and the new state.
    """
    nxt = batch.agg(F.max("revision_id")).first()[0]
    if nxt is None:
        return None, stored
    flags = ch.compact(batch.where(F.col("change_object_type") == "TRANSACTION"))
    state = ch.apply_changes(stored, flags, payloads, at).select(*TXN_COLUMNS)
    # A late part of an earlier landing gets the newest version again. A stop before the log
    # is written makes the next load apply the same changes once more, which changes nothing.
    version = max(int(nxt), _current_version(spark, txn_root))
    state = write_next(state, txn_root, version=version, again=True)
    write_next(batch.select(*LEDGER_CHANGE.fieldNames()), os.path.join(log_root, f"batch={nxt}"))
    return version, state


def ledger_incremental_load(spark: SparkSession, data_dir: str, at: dt.datetime = LOAD_TIME) -> DataFrame:
    """The whole scheduled ledger load, returning the next transaction table.

    Reads the stored state (or, the first time, the landed table and the
    cursor of changes landed before the load time), decides the mode, takes
    the distinct changes after the cursor, compacts and applies them with the
    fetched payloads, appends them to the stored log and writes the new state
    under the advanced cursor. A second run finds no newer revision and
    returns the same state.
    """
    txn_root, log_root = _versions_root(spark, data_dir), _log_root(spark, data_dir)
    log = table(spark, data_dir, "ledger_change")
    stored = read_current(spark, txn_root, LEDGER_TXN)
    if stored is None:
        stored, cursor = table(spark, data_dir, "ledger_txn"), ch.stored_cursor(log, at)
    else:
        cursor = _current_version(spark, txn_root)
    mode = ch.load_mode(log.where(F.col("revision_id") <= F.lit(cursor)), at).first()["mode"]
    if mode == "full":
        return full_load_into(spark, data_dir, txn_root, at)
    batch = ch.changes_since(log, cursor)
    _, state = incremental_step(
        spark, stored, batch, table(spark, data_dir, "ledger_txn_fetch"), at, txn_root, log_root
    )
    return state.select(*TXN_COLUMNS)


def _current_version(spark: SparkSession, root: str) -> int:
    vs = versions(spark, root)
    return vs[-1] if vs else -1


def change_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily landed changes by object type and action, with late arrivals."""
    return ch.daily_volume(table(spark, data_dir, "ledger_change"))


def conform_fetched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check fetched payloads against the table's declared rules before writing.

    Valid rows are written to the staged payload table, rejected rows with
    their reason to a quarantine; the result lists every fetched row with
    ``valid`` and ``reason``.
    """
    from tallyfold.operators.mutations import conform_transactions

    fetched = table(spark, data_dir, "ledger_txn_fetch")
    checked = conform_transactions(fetched, TXN_PAYLOAD_COLUMNS)
    write_next(checked.where("valid").drop("valid", "reason"), state_root(spark, "conformed_txn_fetch", data_dir))
    write_next(checked.where("NOT valid"), state_root(spark, "rejected_txn_fetch", data_dir))
    return checked.select("id", "fetched_at", "valid", "reason")
