"""Change-feed processing: cursor, batch selection, compaction and apply.

The ledger source reports changes as ``(revision_id, action_type,
change_object_type, object_id, date)`` with no payload; payloads are fetched
separately by id. A batch is reduced to three flags per object (new,
updated, deleted) and applied to the stored table as inserts, replacements
and soft deletes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.money import ntz_lit
from tallyfold.io import bounded_broadcast
from tallyfold.schemas import TXN_PAYLOAD_COLUMNS

CREATE, UPDATE, DELETE = "CREATE", "UPDATE", "DELETE"
OBJECT_KEYS = ["change_object_type", "object_id"]
# A change batch with payloads this small is broadcast whole to the stored
# table (payload rows can hold kilobytes of text, so the bound is modest).
BATCH_BROADCAST_ROWS = 200_000
# The narrow change flags (an id and three booleans) broadcast up to this many.
FLAG_BROADCAST_ROWS = 20_000_000


def stored_cursor(log: DataFrame, before: dt.datetime) -> int:
    """The largest revision landed before ``before``; -1 when there is none."""
    v = log.where(F.col("last_modified") < ntz_lit(before)).agg(F.max("revision_id")).first()[0]
    return -1 if v is None else int(v)


def changes_since(log: DataFrame, cursor: int) -> DataFrame:
    """Distinct revisions newer than ``cursor`` (a revision landed twice counts once)."""
    return log.where(F.col("revision_id") > F.lit(cursor)).dropDuplicates(["revision_id"])


def compact(batch: DataFrame) -> DataFrame:
    """One flag set per changed object, walking its changes by date then revision.

    From all flags false: CREATE sets new; UPDATE sets updated unless new is
    set; DELETE clears new if set, else sets deleted and clears updated.

    This fold has a closed form that needs no per-object list: ``new`` is
    whether the object's last CREATE/DELETE is a CREATE; a change sees ``new``
    set exactly when the CREATE/DELETE before it is a CREATE; ``deleted`` is
    whether any DELETE saw ``new`` unset; ``updated`` is whether the last
    change that saw ``new`` unset among UPDATE/DELETE is an UPDATE. So one
    sorted window (which spills like any sort) plus a partial aggregate do
    it, however many changes one object has.
    Columns: ``change_object_type, object_id, is_new, is_updated, is_deleted,
    n_changes, last_revision``.
    """
    order = F.struct(F.col("date"), F.col("revision_id"))
    w = Window.partitionBy(*OBJECT_KEYS).orderBy("date", "revision_id").rowsBetween(Window.unboundedPreceding, -1)
    is_cd = F.col("action_type").isin(CREATE, DELETE)
    marked = batch.withColumn(
        "_new_before", F.coalesce(F.last(F.when(is_cd, F.col("action_type")), ignorenulls=True).over(w) == CREATE, F.lit(False))
    )
    effective = (~F.col("_new_before")) & F.col("action_type").isin(UPDATE, DELETE)
    return marked.groupBy(*OBJECT_KEYS).agg(
        F.coalesce(F.max_by(F.when(is_cd, F.col("action_type")), F.when(is_cd, order)) == CREATE, F.lit(False)).alias(
            "is_new"
        ),
        F.coalesce(
            F.max_by(F.when(effective, F.col("action_type")), F.when(effective, order)) == UPDATE, F.lit(False)
        ).alias("is_updated"),
        F.coalesce(F.bool_or((~F.col("_new_before")) & (F.col("action_type") == DELETE)), F.lit(False)).alias("is_deleted"),
        F.count_distinct("revision_id").alias("n_changes"),
        F.max("revision_id").alias("last_revision"),
    )


def latest_payloads(fetched: DataFrame) -> DataFrame:
    """One payload per id (repeated fetches are identical; the newest is kept)."""
    return fetched.dropDuplicates(["id"])


def apply_changes(
    target: DataFrame,
    flags: DataFrame,
    payloads: DataFrame,
    at: dt.datetime,
    payload_columns: list[str] = TXN_PAYLOAD_COLUMNS,
    batch_broadcast_rows: int = BATCH_BROADCAST_ROWS,
    flag_broadcast_rows: int = FLAG_BROADCAST_ROWS,
    small: bool | None = None,
) -> DataFrame:
    """The next state of ``target`` after one compacted batch.

    New with a payload: the row becomes the payload, stamped ``at``, live
    (replacing any stored row). Otherwise, for a stored id: updated with a
    payload replaces the payload columns and stamps ``at``; deleted sets the
    tombstone at ``at`` and keeps the rest. New without a payload, and
    changes to ids not stored, do nothing.

    The stored table is never shuffled. When the batch with its payloads is
    provably small it is broadcast and joined in one pass. Otherwise only the
    narrow flags (an id and three booleans per changed object) are broadcast
    to mark the touched stored rows; the untouched rows pass through as they
    are and only the touched ones, a batch-sized set, are joined to the
    payloads with a shuffle. A caller that has counted the batch says whether
    it is ``small``; else it is counted here.
    """
    at_lit = ntz_lit(at)
    rest = [c for c in payload_columns if c != "id"]
    pay = latest_payloads(payloads).select(
        "id", *[F.col(c).alias(f"_p_{c}") for c in rest], F.lit(True).alias("_has_payload")
    )
    marks = flags.select(
        F.col("object_id").alias("id"),
        F.col("is_new").alias("_new"),
        F.col("is_updated").alias("_upd"),
        F.col("is_deleted").alias("_del"),
    )
    has = F.coalesce(F.col("_has_payload"), F.lit(False))
    replace = F.coalesce(F.col("_new"), F.lit(False)) & has
    update = ~replace & F.coalesce(F.col("_upd"), F.lit(False)) & has
    delete = ~replace & F.coalesce(F.col("_del"), F.lit(False))
    cols = target.columns
    exprs = []
    for c in cols:
        if c in rest:
            exprs.append(F.when(replace | update, F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "last_modified":
            exprs.append(F.when(replace | update, at_lit).otherwise(F.col(c)).alias(c))
        elif c == "tombstone":
            exprs.append(
                F.when(replace, F.lit(None).cast("timestamp_ntz")).when(delete, at_lit).otherwise(F.col(c)).alias(c)
            )
        else:
            exprs.append(F.col(c))
    batch = marks.join(pay, "id", "left")
    if small is None:
        small = batch.limit(batch_broadcast_rows + 1).count() <= batch_broadcast_rows
    if small:
        batch = F.broadcast(batch)
        kept = target.join(batch, "id", "left").select(*exprs)
    else:
        marked = target.join(bounded_broadcast(marks, flag_broadcast_rows), "id", "left")
        untouched = marked.where(F.col("_new").isNull()).select(*cols)
        touched = marked.where(F.col("_new").isNotNull()).join(pay, "id", "left").select(*exprs)
        kept = untouched.unionByName(touched)
    ids = marks.select("id")
    ids = F.broadcast(ids) if small else bounded_broadcast(ids, flag_broadcast_rows)
    stored_ids = target.select("id").join(ids, "id", "left_semi")
    inserts = (
        batch.where(replace)
        .join(stored_ids, "id", "left_anti")
        .select(
            *[
                (F.col("id") if c == "id" else F.col(f"_p_{c}")).alias(c)
                if c in payload_columns
                else (at_lit.alias(c) if c == "last_modified" else F.lit(None).cast(target.schema[c].dataType).alias(c))
                for c in cols
            ]
        )
    )
    return kept.unionByName(inserts)


def load_mode(log: DataFrame, now: dt.datetime, max_age_days: int = 30) -> DataFrame:
    """Whether the next load is a full reload or incremental, and why.

    Full when there is no stored change (no cursor) or the newest stored
    change landed ``max_age_days`` or more days before ``now``.
    """
    stored = log.where(F.col("last_modified") < ntz_lit(now))
    agg = stored.agg(F.max("revision_id").alias("cursor"), F.max("last_modified").alias("newest_load"))
    age = F.floor(F.timestamp_diff("SECOND", F.col("newest_load"), ntz_lit(now)) / F.lit(86_400)).cast("int")
    full = F.col("cursor").isNull() | F.col("newest_load").isNull() | (age >= max_age_days)
    return agg.select(
        F.when(full, F.lit("full")).otherwise(F.lit("incremental")).alias("mode"),
        "cursor",
        "newest_load",
        age.alias("age_days"),
    )


def daily_volume(log: DataFrame) -> DataFrame:
    """Landed changes per day, object type and action, with late arrivals.

    A revision is late when its ``date`` is before the largest ``date`` of
    all revisions with a smaller ``revision_id``. The running maximum is a
    global order, so it is computed in two passes that stay distributed:
    per range of revisions, then a prefix over the (few) range maxima.
    """
    revs = log.dropDuplicates(["revision_id"]).select("revision_id", "date", "change_object_type", "action_type", "object_id")
    n_parts = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Deterministic revision ranges from approximate quantiles (a handful of
    # bounds): correctness never depends on how even the ranges are.
    probs = [i / n_parts for i in range(1, n_parts)]
    bounds = sorted(set(revs.approxQuantile("revision_id", probs, 0.001))) if n_parts > 1 else []
    bucket = F.size(F.filter(F.array(*[F.lit(int(b)) for b in bounds]).cast("array<bigint>"), lambda x: x < F.col("revision_id")))
    ranged = revs.withColumn("_part", bucket if bounds else F.lit(0))
    part_max = ranged.groupBy("_part").agg(F.max("date").alias("_pmax"))
    wp = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prior_parts = part_max.select("_part", F.max("_pmax").over(wp).alias("_before_part"))
    wl = Window.partitionBy("_part").orderBy("revision_id").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before_local", F.max("date").over(wl))
    flagged = local.join(F.broadcast(prior_parts), "_part", "left").withColumn(
        "_late",
        F.col("date") < F.greatest(F.col("_before_local"), F.col("_before_part")),
    )
    return flagged.groupBy(F.to_date("date").alias("day"), "change_object_type", "action_type").agg(
        F.count("*").alias("changes"),
        F.count_distinct("object_id").alias("objects"),
        F.count(F.when(F.col("_late"), 1)).alias("late"),
    )
