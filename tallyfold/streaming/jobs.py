"""Structured Streaming forms of the loads, ending in the same tables as the batch jobs.

Each job reads one landed table as a file stream, processes every
micro-batch with ``foreachBatch`` and writes the next stored state under a
name derived from the batch, so a retried micro-batch overwrites its own
output instead of adding to it. Progress is checkpointed in the session's
shared folder; ``trigger(availableNow=True)`` consumes what has landed and
stops, which is how a scheduled run resumes from the last checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.money import ntz_lit
from tallyfold.io import checkpointed, read_current, source_key, state_root, version_paths, work_path, write_next
from tallyfold.operators import changes as ch
from tallyfold.plans import diary as diary_plans
from tallyfold.plans import ledger as ledger_plans
from tallyfold.plans import prices
from tallyfold.schemas import FX_QUOTE, LEDGER_CHANGE, LEDGER_TXN, RAW_TABLES


def landed_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A file stream over one landed table in ``data_dir``, in single files or folders of part files.

    What has landed since the last run comes as one micro-batch.
    """
    return spark.readStream.schema(RAW_TABLES[name]).parquet(os.path.join(data_dir, f"{name}*.parquet"))


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything that has landed, micro-batch by micro-batch, then stop."""
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _checkpoint(spark: SparkSession, job: str, data_dir: str) -> str:
    return work_path(spark, "checkpoints", job, source_key(data_dir))


# --- price index ----------------------------------------------------------


def stream_cpi_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the stored index current as point batches land; returns the stored index."""
    root = state_root(spark, "cpi_index_stream", data_dir)
    quarantine = work_path(spark, "quarantine", "cpi_point_stream", source_key(data_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        prices.upsert_points(batch.sparkSession, batch, root, quarantine)

    run_available(landed_stream(spark, data_dir, "cpi_point"), handle, _checkpoint(spark, "cpi", data_dir))
    return read_current(spark, root, prices.STORED_INDEX).select(*prices.INDEX_COLUMNS)


# --- diary ----------------------------------------------------------------


def stream_diary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the diary tables current as answer batches land; returns all entries."""
    root = state_root(spark, "diary_stream", data_dir)
    rejects = work_path(spark, "quarantine", "diary_stream", source_key(data_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        diary_plans.load_batch(batch.sparkSession, batch, root, rejects, use_watermark=False)

    run_available(landed_stream(spark, data_dir, "diary_entry"), handle, _checkpoint(spark, "diary", data_dir))
    return read_current(spark, root, diary_plans.STORED_ENTRY).select(*diary_plans.ENTRY_COLUMNS)


# --- quotes ---------------------------------------------------------------

QUOTE_KEYS = ["ts", "base_currency_code", "currency_code"]


def stream_append_quotes(spark: SparkSession, data_dir: str, lateness: dt.timedelta = dt.timedelta(days=3)) -> DataFrame:
    """Append arriving quotes to a stored quote folder, dropping repeats and late ones.

    A quote repeats an earlier one with the same ``ts``, base and code (the
    smallest id is kept); a quote more than ``lateness`` older than the
    newest ``ts`` stored by earlier micro-batches is late and dropped.
    """
    sink = work_path(spark, "streams", "fx_quote", source_key(data_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        done = version_paths(s, sink)
        earlier = [p for v, p in sorted(done.items()) if v < batch_id + 1]
        stored = None
        if earlier:
            stored = s.read.schema(FX_QUOTE).parquet(*earlier)
        first = batch.groupBy(*QUOTE_KEYS).agg(F.min("id").alias("id"))
        fresh = batch.join(first, QUOTE_KEYS + ["id"], "left_semi")
        if stored is not None:
            newest = stored.agg(F.max("ts")).first()[0]
            fresh = fresh.join(stored.select(*QUOTE_KEYS), QUOTE_KEYS, "left_anti")
            if newest is not None:
                fresh = fresh.where(F.col("ts") >= ntz_lit(newest - lateness))
        write_next(fresh.select(*FX_QUOTE.fieldNames()), sink, version=batch_id + 1)

    run_available(landed_stream(spark, data_dir, "fx_quote"), handle, _checkpoint(spark, "quotes", data_dir))
    return spark.read.schema(FX_QUOTE).parquet(*version_paths(spark, sink).values())


# --- ledger ---------------------------------------------------------------


def stream_ledger_changes(spark: SparkSession, data_dir: str, at: dt.datetime = ledger_plans.LOAD_TIME) -> DataFrame:
    """Apply the change feed landing by landing, resuming from a checkpoint.

    The stored state starts from the landed transaction table and the cursor
    of changes landed before ``at``. Within a micro-batch, each landing
    (rows sharing ``last_modified``) is applied in order with its landing
    time as load time. Revisions that the stored log already has are skipped,
    so a retried micro-batch or a restarted stream applies nothing twice, and
    a late file of an earlier landing loses nothing.
    """
    txn_root = state_root(spark, "ledger_txn_stream", data_dir)
    log_root = state_root(spark, "ledger_change_log_stream", data_dir)
    payloads_path = os.path.join(data_dir, "ledger_txn_fetch.parquet")
    base_path = os.path.join(data_dir, "ledger_txn.parquet")
    log_path = os.path.join(data_dir, "ledger_change.parquet")

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        stored = read_current(s, txn_root, LEDGER_TXN)
        if stored is None:
            stored = s.read.schema(LEDGER_TXN).parquet(base_path)
        # The landed transaction table already holds everything up to this cursor.
        cursor = ch.stored_cursor(s.read.schema(LEDGER_CHANGE).parquet(log_path), at)
        applied = ledger_plans.stored_change_log(s, log_root).select("revision_id").distinct()
        fresh = checkpointed(ch.changes_since(batch, cursor).join(applied, "revision_id", "left_anti"))
        payloads = s.read.schema(RAW_TABLES["ledger_txn_fetch"]).parquet(payloads_path)
        # Landings are few per micro-batch; each is applied as one batch.
        landings = [r[0] for r in fresh.select("last_modified").distinct().orderBy("last_modified").collect()]
        for landed_at in landings:
            one = fresh.where(F.col("last_modified") == ntz_lit(landed_at))
            _, stored = ledger_plans.incremental_step(s, stored, one, payloads, landed_at, txn_root, log_root)

    run_available(landed_stream(spark, data_dir, "ledger_change"), handle, _checkpoint(spark, "ledger", data_dir))
    current = read_current(spark, txn_root, LEDGER_TXN)
    if current is None:
        current = spark.read.schema(LEDGER_TXN).parquet(base_path)
    return current.select(*LEDGER_TXN.fieldNames())
