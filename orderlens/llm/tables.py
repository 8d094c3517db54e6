"""Input tables and intermediate tables of the corpus operators."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import shared_dir


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


# Documents can be long; Spark's own bound would put a whole partition of them into one batch.
BATCH_BYTES = 4 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Bound the Arrow batches of this session and give the Python workers this package.

    A batch takes rows until it holds ``BATCH_BYTES``, so a worker's memory depends on its
    longest text and not on its partition.  Spark serves the workers a zip of the package,
    once per application.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    path = os.path.join(tempfile.mkdtemp(), f"{os.path.basename(top)}.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for folder, _, names in os.walk(top):
            for name in names:
                if name.endswith(".py"):
                    file = os.path.join(folder, name)
                    archive.write(file, os.path.relpath(file, os.path.dirname(top)))
    context.addPyFile(path)
    _shipped.add(context.applicationId)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, under fixed names; other columns cannot clash."""
    prepare_workers(docs.sparkSession)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query that ends in this block, not at some later collection."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)


class Workspace:
    """Intermediate tables in the session's shared folder.

    A written table cuts the lineage and survives the loss of executors.  Each
    table has a folder of its own; ``drop`` removes one early and the JVM
    removes the rest when it ends.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"
        self._made: dict[int, object] = {}

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{uuid.uuid4().hex}"
        with _shuffles_removed(self.spark):
            df.write.parquet(path)
        jvm = self.spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).deleteOnExit(target)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(table)] = (table, target)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``save`` returned and that nothing reads any more."""
        for table in tables:
            _, target = self._made.pop(id(table))
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
