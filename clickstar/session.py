"""Spark session settings and the shared work folder.

Jobs that write (the lake, published tables, stream checkpoints) place their
output under the folder the cluster names in ``spark.checkpoint.dir``; on a
cluster that is shared storage every executor and the driver can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings clickstar jobs are planned for: UTC calendar; adaptive execution
#: (coalesces small shuffle partitions towards the advisory size, splits
#: skewed join partitions at run time); RocksDB for streaming state, so large
#: state lives on local disk rather than the executor heap, with changelog
#: checkpoints that upload only what changed per trigger.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "clickstar", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def reading_in_pieces(spark: SparkSession, max_bytes: int) -> SparkSession:
    """A session like ``spark`` whose tasks read at most ``max_bytes`` of files each.

    It has the same settings otherwise and leaves those of ``spark`` as they are. A smaller limit of
    ``spark`` stays. Parquet row groups are never split.
    """
    limit = "spark.sql.files.maxPartitionBytes"
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    as_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    own.conf.set(limit, min(max_bytes, as_bytes(spark.conf.get(limit))))
    return own


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``. When the session has none and runs in
    local mode, a fresh local folder is created and registered; a cluster
    session without the setting is an error, since a machine-local folder
    would not be visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running clickstar jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickstar-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`work_dir` for one run of a job."""
    return os.path.join(work_dir(spark), "clickstar-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register :func:`work_dir` as the RDD checkpoint folder if none is set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark))


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh run folder and read it back.

    For plans that use the same intermediate result in several branches: each
    branch then reads the written table (with column pruning) instead of
    recomputing it, and the lineage is cut, so a lost executor costs a re-read
    rather than a recomputation from the raw input.
    """
    path = os.path.join(new_run_dir(spark, name), "data")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` exists on its file system (any Hadoop URI).

    Returns None when the session gives no access to the Hadoop file system
    (for example over Spark Connect); callers then fall back to trying a read.
    """
    jvm = getattr(spark, "_jvm", None) or getattr(spark.sparkContext, "_jvm", None)
    jsc = getattr(spark.sparkContext, "_jsc", None)
    if jvm is None or jsc is None:
        return None
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(jsc.hadoopConfiguration()).exists(hadoop_path))


def read_parquet_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet table, or return None if it has not been written yet."""
    if path_exists(spark, path) is False:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except Exception as err:
        text = str(err)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise
