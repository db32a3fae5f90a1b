"""Session helpers: a local session for tests and scripts, and the shared work folder.

Jobs that publish outputs or cut lineage write below the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage that outlives any executor. Only
when a session has none (a laptop, a test) does ``shared_dir`` create a local one.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "rentlens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with settings suited to small inputs; for tests and examples."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Only a local-mode session without one gets a fresh local folder; on a cluster the
    folder must be configured, because executors on other machines write below it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)")
    local = tempfile.mkdtemp(prefix="rentlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def shared_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` below the session's shared folder and read it back, which cuts its lineage.

    Later jobs read the stored rows instead of computing them again, also after an
    executor is lost.
    """
    path = shared_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where `job` publishes for the input `tables_dir` unless told otherwise.

    The same folder below the shared checkpoint folder every time, so that a rerun
    replaces what the run before it published.
    """
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/published/{job}-{source}"
