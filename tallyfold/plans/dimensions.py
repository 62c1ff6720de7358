"""Loads of everything in the ledger but its transactions, and how far it drifts from the source.

Categories, income sources, currencies, accounts and tags live in four tables.
A load brings all four, the stored change log and the revision cursor forward
in one commit, so readers never see some tables before a load and some after.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.money import ntz_lit
from tallyfold.io import checkpointed, commit, committed_tables, read_committed, state_root, table
from tallyfold.operators import changes as ch
from tallyfold.operators.compare import differing_rows
from tallyfold.plans.ledger import LOAD_TIME
from tallyfold.schemas import LEDGER_CHANGE, LEDGER_SNAPSHOT, RAW_TABLES

#: When the objects are loaded: a day after the change feed landed.
DIMENSION_LOAD_TIME = dt.datetime(2022, 12, 16, 3, 0)

#: Stored tables and the object types that the change feed and the snapshot name for them.
OBJECT_TYPES = {
    "budget_category": ["EXPENSE_CATEGORY", "INCOME_SOURCE"],
    "ledger_currency": ["CURRENCY"],
    "ledger_account": ["ACCOUNT"],
    "ledger_tag": ["BUDGET_TAGS"],
}
#: Columns that objects of any type are shown and compared with.
SHARED_COLUMNS = ["budget_family_id", "parent_id", "name", "is_hidden", "sort", "currency_code"]


def _root(spark: SparkSession, data_dir: str, job: str = "ledger_dimensions") -> str:
    return state_root(spark, job, data_dir)


def payload_columns(name: str) -> list[str]:
    """Columns of a stored table that come from the source."""
    return [c for c in RAW_TABLES[name].fieldNames() if c not in ("last_modified", "tombstone")]


def source_records(snapshot: DataFrame, name: str) -> DataFrame:
    """The source's records for one stored table, with the table's column names and their ``source_type``."""
    own = snapshot.where(F.col("object_type").isin(OBJECT_TYPES[name]))
    return own.select(
        F.col("object_type").alias("source_type"),
        *[F.col("name").alias(c) if c == "user_name" else F.col(c) for c in payload_columns(name)],
    )


def apply_to_table(name: str, stored: DataFrame, flags: DataFrame, snapshot: DataFrame, at: dt.datetime) -> DataFrame:
    """One table after a compacted batch; a change counts only for stored objects and payloads of its own type."""
    records, types = source_records(snapshot, name), OBJECT_TYPES[name]
    small = flags.limit(ch.BATCH_BROADCAST_ROWS + 1).count() <= ch.BATCH_BROADCAST_ROWS
    shared = len(types) > 1  # ids are unique within a type
    state = stored.where(~F.coalesce(F.col("object_type").isin(types), F.lit(False))) if shared else None
    for kind in types:
        own = stored.where(F.col("object_type") == kind) if shared else stored
        marks, payloads = flags.where(F.col("change_object_type") == kind), records.where(F.col("source_type") == kind)
        changed = ch.apply_changes(own, marks, payloads, at, payload_columns(name), small=small)
        state = changed if state is None else state.unionByName(changed)
    return state


def current_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the four tables as of the last load, or as landed before the first one."""
    loaded = read_committed(spark, _root(spark, data_dir), name)
    return table(spark, data_dir, name) if loaded is None else loaded


def as_objects(tables: dict[str, DataFrame]) -> DataFrame:
    """All four tables as rows of one form; columns that a type lacks are NULL."""
    out = None
    for name, rows in tables.items():
        kind = F.col("object_type") if "object_type" in rows.columns else F.lit(OBJECT_TYPES[name][0])

        def column(c: str, rows: DataFrame = rows) -> Column:
            source = "user_name" if c == "name" and "user_name" in rows.columns else c
            return (F.col(source) if source in rows.columns else F.lit(None).cast(LEDGER_SNAPSHOT[c].dataType)).alias(c)

        part = rows.select(kind.alias("object_type"), "id", *[column(c) for c in SHARED_COLUMNS], "last_modified", "tombstone")
        out = part if out is None else out.unionByName(part)
    return out


def ledger_dimension_load(spark: SparkSession, data_dir: str, at: dt.datetime = DIMENSION_LOAD_TIME) -> DataFrame:
    """Apply the landed changes to categories, currencies, accounts and tags; returns their next state.

    The first load starts from the landed tables and the changes that landed before the current batch, later
    ones from the last commit. A load that finds no newer revision changes nothing.
    """
    root, log = _root(spark, data_dir), table(spark, data_dir, "ledger_change")
    cursor, done = committed_tables(spark, root)
    batch = ch.changes_since(log, cursor if done else ch.stored_cursor(log, LOAD_TIME))
    newest = batch.agg(F.max("revision_id")).first()[0]
    if newest is not None:
        batch = checkpointed(batch)
        flags = checkpointed(ch.compact(batch.where(F.col("change_object_type") != "TRANSACTION")))
        snapshot = table(spark, data_dir, "ledger_snapshot")
        tables = {name: apply_to_table(name, current_table(spark, data_dir, name), flags, snapshot, at) for name in OBJECT_TYPES}
        commit(spark, root, int(newest), tables, {"ledger_change": batch.select(*LEDGER_CHANGE.fieldNames())})
    return as_objects({name: current_table(spark, data_dir, name) for name in OBJECT_TYPES})


def ledger_dimension_reload(spark: SparkSession, data_dir: str, at: dt.datetime = DIMENSION_LOAD_TIME) -> DataFrame:
    """Replace all four tables by the source's complete snapshot; returns the new state.

    For when the change feed is too old to follow. The cursor moves to the newest landed revision, so the next
    load goes on from there. Records of unknown types are set aside in the table ``rejected_objects``.
    """
    root, snapshot = _root(spark, data_dir, "ledger_dimensions_reloaded"), table(spark, data_dir, "ledger_snapshot")
    stamps = {"last_modified": ntz_lit(at), "tombstone": F.lit(None).cast("timestamp_ntz")}
    tables = {
        name: source_records(snapshot, name).dropDuplicates(["source_type", "id"]).drop("source_type").withColumns(stamps).select(*RAW_TABLES[name].fieldNames())
        for name in OBJECT_TYPES
    }
    known = [kind for kinds in OBJECT_TYPES.values() for kind in kinds]
    rejected = snapshot.where(~F.coalesce(F.col("object_type").isin(known), F.lit(False)))
    newest = table(spark, data_dir, "ledger_change").agg(F.max("revision_id")).first()[0]
    commit(spark, root, int(newest or 0), tables | {"rejected_objects": rejected})
    return as_objects({name: read_committed(spark, root, name) for name in OBJECT_TYPES})


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects that differ between the loaded tables and the source's snapshot, to decide on a full reload.

    ``difference`` is ``missing`` (the snapshot alone has the object), ``surplus`` (only the stored side has it
    live) or ``changed``, with the differing columns in ``fields``.
    """
    stored = ledger_dimension_load(spark, data_dir).where(F.col("tombstone").isNull())
    stamps = {"last_modified": F.lit(None).cast("timestamp_ntz"), "tombstone": F.lit(None).cast("timestamp_ntz")}
    snapshot = table(spark, data_dir, "ledger_snapshot")
    source = as_objects({name: source_records(snapshot, name).withColumns(stamps) for name in OBJECT_TYPES})
    found = differing_rows(stored, source, ["object_type", "id"], SHARED_COLUMNS)
    side = F.when(F.col("only") == "right", "missing").when(F.col("only") == "left", "surplus").otherwise("changed")
    return found.select("object_type", "id", side.alias("difference"), F.when(F.size("fields") > 0, F.array_join(F.array_sort("fields"), ",")).alias("fields"))

