"""Session helpers: table loading and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``.

    Selecting ``columns`` here keeps the scan's ReadSchema narrow.
    """
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    return df.select(*columns) if columns else df


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context). Only a local-mode session without either gets a fresh folder
    under the system temp dir; on a cluster that would be machine-local, so an
    unset value is an error there.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-"))
    return sc.getCheckpointDir()


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored under path; other errors are not hidden."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below :func:`work_root` for one run of a job."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


_SCAN_BYTES, _SHUFFLED_ROWS = 16 << 20, 250_000
_SCANS, _SHUFFLES = "spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions"
_MERGED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@contextmanager
def small_tasks(spark: SparkSession, rows: int):
    """For work on whole records that runs inside: scans read at most 16 MB of
    files a task, and ``rows`` records are shuffled in parts of 250,000, which
    Spark merges only up to 16 MB.

    A Parquet record takes twenty times its stored size in a hash table or a
    sort. With tasks of a fixed number or of 128 MB of files, these would
    outgrow a task's memory and spill. Settings that give smaller tasks stay."""
    before = {name: spark.conf.get(name) for name in (_SCANS, _SHUFFLES, _MERGED)}
    for name in (_SCANS, _MERGED):
        if spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before[name]) > _SCAN_BYTES:
            spark.conf.set(name, str(_SCAN_BYTES))
    if rows > int(before[_SHUFFLES]) * _SHUFFLED_ROWS:
        spark.conf.set(_SHUFFLES, str(-(-rows // _SHUFFLED_ROWS)))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _materialized_path(spark: SparkSession, df: DataFrame, label: str, source: DataFrame) -> str:
    """Write ``df`` as Parquet under a fresh work folder and return the path.

    Later passes read only the columns they need from the written table
    instead of re-running what produced it, the lineage is cut, and a lost
    executor costs a re-read rather than a recomputation. If ``source`` is read
    in fewer partitions than there are cores, the result is spread so that the
    table has a file per core to read in parallel. ``df`` itself isn't asked
    for its partitions, since that would run its shuffles once more.
    """
    cores = spark.sparkContext.defaultParallelism
    path = fresh_dir(spark, label)
    with small_tasks(spark, source.count()):
        if source.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
        df.write.parquet(path)
    return path


# Work tables already written in this session: (application, label, source
# files) → path. Jobs that start from the same derived table (the distinct
# records, the complete model rows) read it instead of rebuilding it.
_SHARED: dict[tuple, str] = {}


def fingerprint(source: DataFrame) -> tuple:
    """Rows of a file-based table and a checksum of their files' paths, lengths
    and modification times; no column is read for it."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return tuple(source.select(file.cast("decimal(20,0)").alias("file")).agg(F.count("*"), F.sum("file")).first())


def shared_table(spark: SparkSession, label: str, source: DataFrame, build) -> DataFrame:
    """``build()`` materialised once per session and per set of source files.

    ``source`` is the table the result is derived from. The key holds a
    fingerprint of its files, so a table replaced in place gives a new result.
    """
    key = (spark.sparkContext.applicationId, label, fingerprint(source))
    path = _SHARED.get(key)
    if path is not None:
        try:
            return spark.read.parquet(path)
        except AnalysisException:
            _SHARED.pop(key, None)
    path = _materialized_path(spark, build(), label, source)
    _SHARED[key] = path
    return spark.read.parquet(path)
