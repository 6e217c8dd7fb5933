"""Session helpers: a configured SparkSession and the shared working folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or write intermediate tables
use the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that
must be shared storage (HDFS, object store); it is read from the session and
never invented by library code.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Folders that ``materialize`` made in this process and ``close_session`` deletes.
_INTERMEDIATE: list[str] = []


def build_session(
    master: str = "local[*]",
    app_name: str = "salestar",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs rely on.

    AQE stays on so that joins against dimensions whose runtime size is below
    the broadcast threshold become broadcast joins, skewed join partitions are
    split, and small shuffle partitions are coalesced.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    Raises a clear error when the session names none: lineage cuts and
    intermediate tables must go to storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder before running salestar jobs"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run's tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/salestar-{name}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder that holds the latest output ``name`` of the input folder ``tables_dir``; a rerun overwrites it."""
    base = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/salestar-{name}-{hashlib.sha256(tables_dir.encode()).hexdigest()[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def input_fingerprint(spark: SparkSession, path: str) -> tuple[int, int]:
    """(total bytes, modification time) of a file or folder, to tell whether an input changed."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength()), int(fs.getFileStatus(hpath).getModificationTime())


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as a Parquet table and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing its inputs) in a single job, and later reads get column
    pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    _INTERMEDIATE.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_by_key(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``materialize``, but dealt out by ``key``, so that joins on it never shuffle this table again."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    _INTERMEDIATE.append(path)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    rows = df.repartition(buckets, key)
    rows.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    return spark.table(table)


def close_session(spark: SparkSession) -> None:
    """Delete the intermediate tables that ``materialize`` wrote since the session began, and stop the session.

    Results that jobs returned as DataFrames may rest on these tables, so write
    or collect them first. Written outputs stay.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while _INTERMEDIATE:
        path = jvm.org.apache.hadoop.fs.Path(_INTERMEDIATE.pop())
        path.getFileSystem(conf).delete(path, True)
    spark.stop()
