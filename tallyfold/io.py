"""Reading raw tables, choosing where jobs write, and size-checked broadcasts."""

from __future__ import annotations

import json
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.schemas import RAW_TABLES

# Upper bound on rows of a side that may be broadcast without a shuffle.
# A few million narrow rows stay well under the default broadcast limits.
DEFAULT_BROADCAST_ROWS = 2_000_000

# A commit record: the folders that hold each table's rows, and their schema as JSON.
COMMIT = "name string, path string, schema string"

# Folders made for local sessions that name no shared folder, per SparkContext.
_LOCAL_DIRS: dict[int, str] = {}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    path = os.path.join(data_dir, f"{name}.parquet")
    return spark.read.schema(RAW_TABLES[name]).parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and written state.

    On a cluster this is ``spark.checkpoint.dir`` (set by the deployment).
    Only a local session without one gets a fresh folder of its own, so
    nothing is ever written to a machine-local folder on a cluster.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    key = id(sc)
    if key in _LOCAL_DIRS:
        return _LOCAL_DIRS[key]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that persist state need a shared folder"
        )
    folder = tempfile.mkdtemp(prefix="tallyfold-")
    sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
    _LOCAL_DIRS[key] = folder
    return folder


# Layout version of everything written under the shared folder; a new
# version never reads state written in an older layout.
STATE_LAYOUT = "tallyfold-v6"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, 'marts', 'expenses')``."""
    return os.path.join(shared_dir(spark), STATE_LAYOUT, *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never used path under the shared folder for one run's output."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it provably has at most ``max_rows`` rows.

    The check is a bounded count (``limit(max_rows + 1)``), so it never scans
    more than the bound. Beyond it the frame is returned unchanged and the
    join falls back to a shuffle (with AQE free to re-plan it at runtime).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared folder and read it back, for rows that several jobs need."""
    path = fresh_path(df.sparkSession, "steps", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def source_key(data_dir: str) -> str:
    """A short stable name for a landing folder, so state of different sources never mixes."""
    import hashlib

    place = data_dir.rstrip("/") if ":" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def state_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder holding the stored versions of one job's table for one source."""
    return work_path(spark, "state", job, source_key(data_dir))


def version_paths(spark: SparkSession, root: str) -> dict[int, str]:
    """Completely written versions under ``root``: version number -> folder.

    A version folder is ``v=<n>.<attempt>``; only folders with a ``_SUCCESS``
    marker count, and of several attempts at one version the latest stands.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return {}
    found: dict[int, tuple[int, str]] = {}
    for st in fs.listStatus(path):
        name, done = st.getPath().getName(), jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        if name.startswith("v=") and fs.exists(done):
            attempt = (fs.getFileStatus(done).getModificationTime(), st.getPath().toString())
            version = int(name[2:].split(".", 1)[0])
            found[version] = max(attempt, found.get(version, attempt))
    return {version: attempt[1] for version, attempt in found.items()}


def versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers with a completely written folder under ``root``, ascending."""
    return sorted(version_paths(spark, root))


def read_current(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """The newest completely written version under ``root``, or None."""
    paths = version_paths(spark, root)
    if not paths:
        return None
    return spark.read.schema(schema).parquet(paths[max(paths)]).select(*schema.fieldNames())


def write_next(df: DataFrame, root: str, version: int | None = None, partition_by: list[str] | None = None, again: bool = False) -> DataFrame:
    """Write ``df`` as a new version under ``root`` and return it read back.

    Nothing is ever overwritten or removed: each write goes to a new attempt
    folder ``v=<n>.<attempt>``, and only folders with a ``_SUCCESS`` marker
    count, so a reader never sees a half-written state and a failed or
    retried write leaves the previous state current. A version that is
    already complete is not written again, unless ``again`` asks for it.
    """
    spark = df.sparkSession
    done = version_paths(spark, root)
    if version is None:
        version = (max(done) + 1) if done else 1
    if version in done and not again:
        return spark.read.schema(df.schema).parquet(done[version]).select(*df.columns)
    path = os.path.join(root, f"v={version}.{uuid.uuid4().hex[:12]}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def append_missing(rows: DataFrame, root: str, keys: list[str]) -> None:
    """Add rows to the versions under ``root`` unless one of them has their keys; NULL equals NULL."""
    done = version_paths(rows.sparkSession, root)
    if done:
        stored = rows.sparkSession.read.schema(rows.schema).parquet(*done.values()).select(*[F.col(k).alias(f"_{k}") for k in keys])
        known = F.lit(True)
        for k in keys:
            known = known & F.col(k).eqNullSafe(F.col(f"_{k}"))
        rows = rows.join(stored, known, "left_anti")
    if not rows.isEmpty():
        write_next(rows, root)


def committed_tables(spark: SparkSession, root: str) -> tuple[int, list[Row]]:
    """Number of the newest commit under ``root`` (-1 without one), and ``name, path, schema`` of every folder it holds."""
    done = version_paths(spark, os.path.join(root, "commits"))
    if not done:
        return -1, []
    newest = max(done)
    return newest, spark.read.schema(COMMIT).parquet(done[newest]).collect()


def read_committed(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """One table of the newest commit under ``root``, or None where it has none of that name."""
    parts = [part for part in committed_tables(spark, root)[1] if part["name"] == name]
    if not parts:
        return None
    schema = StructType.fromJson(json.loads(parts[-1]["schema"]))
    return spark.read.schema(schema).parquet(*[part["path"] for part in parts])


def commit(spark: SparkSession, root: str, number: int, replaced: dict[str, DataFrame], appended: dict[str, DataFrame] | None = None) -> None:
    """Make new contents of several tables current at once, under ``number``.

    Every table is written to a folder of its own first. Readers see none of them until the commit record,
    one small file that lists the folders of all tables, is complete. A job that stops before leaves the
    state of the last commit as it was. ``appended`` rows are added to what their table holds already.
    """
    newest, parts = committed_tables(spark, root)
    kept = [tuple(part) for part in parts if part["name"] not in replaced]
    attempt = uuid.uuid4().hex
    for name, rows in (replaced | (appended or {})).items():
        path = os.path.join(root, "tables", name, attempt)
        rows.write.parquet(path)
        kept.append((name, path, rows.schema.json()))
    record = spark.createDataFrame(kept, COMMIT).coalesce(1)
    write_next(record, os.path.join(root, "commits"), version=max(number, newest), again=True)
