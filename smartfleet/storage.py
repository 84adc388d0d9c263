"""Where jobs keep what they write: a shared folder named by the cluster.

Outputs, stored cohorts and checkpoints live under ``spark.checkpoint.dir`` (or
``smartfleet.output.dir`` when set), a folder every executor can reach. Each run writes
into a fresh, uniquely named folder, so a job never replaces files it did not create
itself in the same run; "current" versions of stored tables are the newest committed ones.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.layout import SNAPSHOTS

OUTPUT_DIR_CONF = "smartfleet.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and outputs, read from the session.

    On a local master with no folder configured, a private one is made under the system
    temporary folder and recorded on the session; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="smartfleet-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return _join(shared_root(spark), "smartfleet")


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def run_id() -> str:
    """A name that sorts by creation time (to the nanosecond) and is unique across runs."""
    ns = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(ns // 1_000_000_000))
    return f"{stamp}{ns % 1_000_000_000:09d}-{uuid.uuid4().hex[:12]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return _join(output_root(spark), job, run_id())


def dataset_key(path: str) -> str:
    """A folder-safe name for an input location, different for every location."""
    name = re.sub(r"[^A-Za-z0-9._-]+", "_", path.strip("/"))[-60:]
    return f"{name}-{hashlib.sha256(path.rstrip('/').encode()).hexdigest()[:16]}"


def source_state(spark: SparkSession, source: str) -> str:
    """A short digest of what lies in a folder: sizes, number of files, times of change."""
    fs, path = _fs(spark, source)
    if not fs.exists(path):
        return "none"
    total = fs.getContentSummary(path)
    times = sorted((s.getPath().getName(), s.getModificationTime()) for s in fs.listStatus(path))
    state = f"{total.getLength()} {total.getFileCount()} {times}"
    return hashlib.sha256(state.encode()).hexdigest()[:16]


def store_dir(spark: SparkSession, table: str, source: str) -> str:
    """The home of a stored table derived from ``source`` as it is now, holding its versions.

    In a folder of stored tables that is the snapshot table: when it changes, derived tables
    get a new home and are built anew, while new files beside it leave them in use.
    """
    snapshots = f"{source.rstrip('/')}/{SNAPSHOTS}.parquet"
    state = source_state(spark, snapshots if exists(spark, snapshots) else source)
    return _join(output_root(spark), "store", dataset_key(source), state, table)


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """Where the homes of a stream over ``source`` lie; see ``growing_dir``."""
    return _join(output_root(spark), "streams", dataset_key(source), job)


def _files_state(files: DataFrame, until: int | None = None) -> tuple[int, str]:
    """The newest time of change, up to ``until``, and a digest of the files up to it."""
    changed = F.unix_millis("modificationTime")
    seen = files if until is None else files.where(changed <= until)
    row = seen.agg(F.max(changed), F.count("*"), F.sum(
        F.xxhash64("path", "length", changed).cast("decimal(38,0)"))).first()
    return row[0] or 0, hashlib.sha256(f"{row[1]} {row[2]}".encode()).hexdigest()[:16]


def growing_dir(spark: SparkSession, parent: str, source: str, pattern: str = "*") -> str:
    """The home, within ``parent``, of results that take in the files of ``source`` as they come.

    It stays the same while files are only added. Once files seen earlier have changed or
    vanished, as when a table is overwritten, results that contain them are of no use, and a
    new home begins. Each home notes, in the name of an empty file, how new the files were
    that it has seen, and a digest of them.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", pattern).load(source)
             .select("path", "length", "modificationTime"))
    now = "{:020d}-{}".format(*_files_state(files))
    for name in reversed(children(spark, parent)):
        home = _join(parent, name)
        seen = max(children(spark, _join(home, "_seen")), default=None)
        if seen == now:
            return home
        if seen and seen.endswith(f"-{_files_state(files, int(seen.split('-')[0]))[1]}"):
            break
    else:
        home = _join(parent, f"since={run_id()}")
    mark(spark, _join(home, "_seen", now))
    return home


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in order; none if it doesn't exist."""
    fs, jpath = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else []


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, False).close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Version folders of a stored table that finished writing (they hold ``_SUCCESS``)."""
    fs, jpath = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())
    return [_join(table_dir, n) for n in names
            if n.startswith("v=") and exists(spark, _join(table_dir, n, "_SUCCESS"))]


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None


def new_version_dir(table_dir: str) -> str:
    return _join(table_dir, f"v={run_id()}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder, cutting its lineage.

    Used before loops and reused intermediate results, so a lost executor costs a
    re-read of the checkpoint rather than a replay of the whole plan.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


__all__ = [
    "OUTPUT_DIR_CONF", "checkpoint", "children", "committed_versions", "dataset_key", "exists",
    "growing_dir", "is_folder", "latest_version", "mark", "new_run_dir", "new_version_dir", "output_root",
    "run_id", "shared_root", "source_state", "store_dir",
    "stream_dir",
]
