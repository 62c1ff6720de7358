"""Finding the rows in which two versions of a table differ, without comparing all of them field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets of keys with a checksum each; so many rows at most are ever broadcast.
BUCKETS = 1 << 16


def _fingerprint(columns: list[str], seed: int) -> Column:
    # Hashes pass over NULLs, so where they are is hashed too.
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")


def differing_rows(left: DataFrame, right: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Keys whose rows differ between two tables: ``*keys, only, fields``.

    ``only`` is ``left`` or ``right`` for a row that the other table lacks, else NULL, and ``fields`` then lists
    the columns that differ. Text is compared exactly, and NULL equals NULL alone. Equal repeats of a row count once.

    Both tables are first summed up to checksums of key buckets, in one pass and with next to no shuffle. Only rows
    of buckets whose checksums differ go on to be joined, so the work follows the differences.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).alias("_bucket")

    def summed(df: DataFrame, side: str) -> DataFrame:
        sums = F.struct(*[F.sum(_fingerprint(keys + columns, seed)).alias(f"s{seed}") for seed in (1, 2)])
        return df.groupBy(bucket).agg(sums.alias(side))

    unequal = summed(left, "_l").join(summed(right, "_r"), "_bucket", "full").where(~F.col("_l").eqNullSafe(F.col("_r"))).select("_bucket")

    def open_rows(df: DataFrame, side: str) -> DataFrame:
        rows = df.select(*keys, F.struct(*columns).alias(side), bucket)
        return rows.join(F.broadcast(unequal), "_bucket", "left_semi").drop("_bucket").distinct()

    both = open_rows(left, "_l").join(open_rows(right, "_r"), keys, "full")
    only = F.when(F.col("_r").isNull(), "left").when(F.col("_l").isNull(), "right")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")), F.lit(c)) for c in columns]))
    fields = F.when(only.isNull(), changed).otherwise(F.array().cast("array<string>"))
    return both.select(*keys, only.alias("only"), fields.alias("fields")).where(F.col("only").isNotNull() | (F.size("fields") > 0))
