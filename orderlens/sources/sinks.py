"""Output tables in one folder per run, with a commit log.

A job run writes every output to ``<base>/<run id>/<output>`` and, only when all
outputs are written, adds one row per output to the commit log ``<base>/_runs``.
Readers take the latest committed run.  So:

- each run's folder holds exactly one copy of each output, in its own columns;
- a later run replaces the earlier one for every reader at once, never a mix;
- an interrupted run is invisible, and a restart writes a new, complete run.

Nothing is deleted: removing old runs is left to the owner of the folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import COMPRESSION

COMMIT_LOG = "_runs"


def new_run_id() -> str:
    """A sortable, unique run id: UTC time plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_path(base_dir: str, run_id: str, output: str) -> str:
    return f"{base_dir.rstrip('/')}/{run_id}/{output}"


def write_run(df: DataFrame, base_dir: str, run_id: str, output: str, fmt: str = "parquet") -> T.StructType:
    """Write ``df`` as an output of a run and return its schema, which readers of text formats need."""
    writer = df.write
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
        writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if fmt == "parquet":
        writer = writer.option("compression", COMPRESSION)
    writer.format(fmt).save(run_path(base_dir, run_id, output))
    return df.schema


def commit_run(spark: SparkSession, base_dir: str, run_id: str, outputs: Sequence[str]) -> None:
    """Record a completed run: one row per output in ``<base_dir>/_runs`` (append only)."""
    rows = [(run_id, name) for name in outputs]
    log = spark.createDataFrame(rows, "run_id string, output string")
    log.coalesce(1).write.mode("append").parquet(f"{base_dir.rstrip('/')}/{COMMIT_LOG}")


def committed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema("run_id string, output string").parquet(f"{base_dir.rstrip('/')}/{COMMIT_LOG}")


def latest_run(spark: SparkSession, base_dir: str, output: str) -> str | None:
    """The newest committed run id holding ``output`` (a one-value read of the commit log)."""
    row = committed_runs(spark, base_dir).where(F.col("output") == output).agg(F.max("run_id")).first()
    return row[0] if row else None


def read_run(
    spark: SparkSession, base_dir: str, run_id: str, output: str, schema: T.StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """One output of a run."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(run_path(base_dir, run_id, output))


def read_latest(spark: SparkSession, base_dir: str, output: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """The latest committed copy of ``output`` under ``base_dir``."""
    run_id = latest_run(spark, base_dir, output)
    if run_id is None:
        raise FileNotFoundError(f"no committed run of {output!r} under {base_dir}")
    return read_run(spark, base_dir, run_id, output, schema, fmt)
