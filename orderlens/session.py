"""Spark session and shared-folder helpers."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  A session built elsewhere keeps its own
# values; results never depend on them, only speed does.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ui.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Most ids are hexadecimal text, which Spark's default codec leaves at twice the size.
COMPRESSION = "zstd"


def build_session(app_name: str = "orderlens", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings (``conf`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Without either, a local session gets a temporary folder for its lifetime;
    a cluster has no folder that is safe to assume, so that is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
        path = tempfile.mkdtemp(prefix="orderlens-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, key: str) -> str:
    """A stable folder for a job's outputs under the shared folder, one per input location."""
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/orderlens/{job}/{digest}"


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder name under the shared folder (not created here)."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back; the lineage ends there.

    The folder is removed when the application ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, prefix)
    df.write.parquet(path, compression=COMPRESSION)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
