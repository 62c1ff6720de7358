"""Writes into stored tables: conformance checks, keyed upserts, ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.money import ntz_lit
from tallyfold.io import checkpointed

# Operation types a transaction may have, compared exactly.
OPERATION_TYPES = ["EXPENSE", "INCOME", "MOVE", "CHANGE"]
# Longest comment the stored column accepts.
MAX_TEXT = 65535


def conform_transactions(fetched: DataFrame, payload_columns: list[str]) -> DataFrame:
    """Adds ``valid`` and ``reason`` (first failed rule) to fetched payloads.

    Rules in order: NULL id (``null_key``), unknown operation type
    (``bad_enum``), a NULL required field (``null_field``), an over-long
    comment (``too_long``), and one id fetched with two different payloads
    (``key_conflict``). Exact repeats of one payload stay valid.
    """
    payload = F.struct(*[F.col(c) for c in payload_columns])
    w = Window.partitionBy("id")
    distinct_payloads = F.size(F.collect_set(payload).over(w))
    reason = (
        F.when(F.col("id").isNull(), F.lit("null_key"))
        .when(~F.coalesce(F.col("operation_type").isin(OPERATION_TYPES), F.lit(False)), F.lit("bad_enum"))
        .when(
            F.col("budget_object_id").isNull()
            | F.col("currency_id").isNull()
            | F.col("amount").isNull()
            | F.col("operation_date").isNull(),
            F.lit("null_field"),
        )
        .when(F.coalesce(F.length("comment") > MAX_TEXT, F.lit(False)), F.lit("too_long"))
        .when(F.col("_n_payloads") > 1, F.lit("key_conflict"))
    )
    return (
        fetched.withColumn("_n_payloads", distinct_payloads)
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .drop("_n_payloads")
    )


def upsert(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Insert or replace by key: incoming rows win, stored rows of other keys stay."""
    return stored.join(incoming.select(*keys).distinct(), keys, "left_anti").unionByName(incoming)


def append_new(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not stored yet (replays append nothing)."""
    return incoming.join(stored.select(*keys), keys, "left_anti")


def surrogate_key(df: DataFrame, natural_key: list[str], name: str = "id") -> DataFrame:
    """A 63-bit id hashed from the natural key (stable across reruns and executors)."""
    return df.withColumn(name, F.abs(F.xxhash64(*[F.col(c) for c in natural_key])))


def numbered(df: DataFrame, after: int, order: list[str], name: str = "id") -> DataFrame:
    """Add gapless ids from ``after + 1`` on, in the order of ``order``.

    Each partition gets a range of ids as long as its row count, so only counts pass through the driver.
    The rows are checkpointed first: a lost executor's partition comes back with the same rows and ids.
    """
    rows = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order))
    at, part = F.monotonically_increasing_id(), F.spark_partition_id()
    counts = {r["part"]: r["n"] for r in rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    first, starts = after + 1, []
    for k in range(max(counts, default=-1) + 1):
        starts.append(first)
        first += counts.get(k, 0)
    start = F.get(F.array(*[F.lit(s) for s in starts]).cast("array<bigint>"), part)
    return rows.withColumn(name, start + at.bitwiseAND(F.lit((1 << 33) - 1)))  # a row's place in its partition


def update_by_key(target: DataFrame, updates: DataFrame, key: str, at, payload: list[str]) -> DataFrame:
    """Replace the ``payload`` columns and ``last_modified`` of stored rows that
    have an update; the tombstone and rows without an update stay as they are.
    Ids only in ``updates`` are not inserted."""
    u = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in payload], F.lit(True).alias("_hit"))
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = []
    for c in target.columns:
        if c in payload:
            cols.append(F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "last_modified":
            cols.append(F.when(hit, ntz_lit(at)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return target.join(u, key, "left").select(*cols)


def soft_delete(target: DataFrame, ids: DataFrame, key: str, at) -> DataFrame:
    """Set ``tombstone`` on stored rows whose key is in ``ids``; payload and
    ``last_modified`` stay."""
    hits = ids.select(key).distinct().withColumn("_hit", F.lit(True))
    return target.join(hits, key, "left").select(
        *[
            F.when(F.coalesce(F.col("_hit"), F.lit(False)), ntz_lit(at)).otherwise(F.col(c)).alias(c)
            if c == "tombstone"
            else F.col(c)
            for c in target.columns
        ]
    )


def conform(
    df: DataFrame,
    schema,
    keys: list[str],
    max_lengths: dict[str, int] | None = None,
    required: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Rows that fit a declared table schema, and the rejected rows with a reason.

    Each column is cast to its declared type with ``try_cast`` (a value that
    does not fit, such as text in a number column or a decimal with too many
    digits, is rejected as ``bad_type``); declared text lengths are checked
    (``too_long``); required columns must be present (``null_field``); and a
    key must not carry two different rows (``key_conflict``; exact repeats
    are kept once). Returns ``(valid, rejected)``; ``valid`` has the schema's
    columns and types.
    """
    lengths = max_lengths or {}
    need = required or keys
    typed = df.select(
        *[F.col(f.name).alias(f"_raw_{f.name}") for f in schema.fields],
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields],
    )
    bad_type = F.lit(False)
    for f in schema.fields:
        bad_type = bad_type | (F.col(f"_raw_{f.name}").isNotNull() & F.col(f.name).isNull())
    too_long = F.lit(False)
    for c, n in lengths.items():
        too_long = too_long | F.coalesce(F.length(c) > n, F.lit(False))
    missing = F.lit(False)
    for c in need:
        missing = missing | F.col(c).isNull()
    distinct_rows = typed.select(*schema.fieldNames()).distinct()
    conflicts = distinct_rows.groupBy(*keys).count().where(F.col("count") > 1).select(*keys, F.lit(True).alias("_conflict"))
    checked = typed.join(conflicts, keys, "left").withColumn(
        "reason",
        F.when(missing, F.lit("null_field"))
        .when(bad_type, F.lit("bad_type"))
        .when(too_long, F.lit("too_long"))
        .when(F.coalesce(F.col("_conflict"), F.lit(False)), F.lit("key_conflict")),
    )
    valid = checked.where(F.col("reason").isNull()).select(*schema.fieldNames()).distinct()
    rejected = checked.where(F.col("reason").isNotNull()).select(
        *[F.col(f"_raw_{f.name}").alias(f.name) for f in schema.fields], "reason"
    )
    return valid, rejected
