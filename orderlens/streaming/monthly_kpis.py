"""Monthly delivered-order KPIs kept current while orders, items, payments and reviews stream in.

Design (Structured Streaming, micro-batch):

1. Each of the four fact tables is a file stream read with its declared raw
   schema.  ``foreachBatch`` appends every micro-batch, as it arrives, to a
   landing table for that stream.  The streaming checkpoint records which
   files were consumed, so after a stop the queries resume where they were;
   a batch replayed after a failure may land twice, which is harmless because
   the load rule drops exact repeated rows.
2. After landing, the batch's purchase months are found (directly for orders,
   through the landed orders for the other streams).  Those months are
   recomputed from everything landed so far, through exactly the same plan as
   the batch job (load rule, rollups, master, ``kpi_monthly``), and appended
   to the output table with a new version number.  The output is read as the
   latest version of each month.

No watermark is used: a row arriving months late still lands and triggers a
refresh of its purchase month, and rows whose order has not arrived yet are
counted when the order lands.  Static dimensions (customers, geography,
products, sellers, category names) are read from the input folder.
"""

from __future__ import annotations

import itertools
import threading
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.text import strip_whitespace
from orderlens.functions.timefmt import calendar_columns, parse_timestamp_text
from orderlens.plans import kpis
from orderlens.plans.master import MarketplaceTables
from orderlens.sources.load import RawSource
from orderlens.sources.schemas import ORDER_ITEMS, ORDERS, PAYMENTS, RAW_SCHEMAS, REVIEWS

STREAMED_TABLES = (ORDERS, ORDER_ITEMS, PAYMENTS, REVIEWS)
OUTPUT_TABLE = "kpi_monthly_versions"


def _purchase_month(orders: DataFrame) -> DataFrame:
    """(order_id, month) of raw order rows, with the load rule's trimming and parsing."""
    ts = parse_timestamp_text(strip_whitespace(F.col("order_purchase_timestamp")))
    month = calendar_columns(ts)["order_purchase_month"]
    return orders.select(strip_whitespace(F.col("order_id")).alias("order_id"), month.alias("month")).where(
        F.col("month").isNotNull()
    )


def read_landed(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Everything landed so far for a streamed table; empty (same schema) before its first batch."""
    return _read_or_empty(spark, f"{landing_dir}/{table}", RAW_SCHEMAS[table])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class _LandedSource(RawSource):
    """Raw tables for a refresh: streamed tables from the landing area, restricted to some months."""

    landing_dir: str = ""
    months: DataFrame | None = None

    def raw(self, table: str) -> DataFrame:
        if table not in STREAMED_TABLES:
            return super().raw(table)
        landed = read_landed(self.spark, self.landing_dir, table)
        orders = read_landed(self.spark, self.landing_dir, ORDERS)
        wanted = _purchase_month(orders).join(self.months, on="month", how="left_semi").select("order_id").distinct()
        return landed.join(wanted, strip_whitespace(landed["order_id"]) == wanted["order_id"], "left_semi")


class MonthlyKpiStream:
    """Incremental monthly KPI job over streamed order, item, payment and review files.

    ``input_dir`` holds the nine raw tables (the four streamed ones as folders or
    files that grow); ``work_dir`` holds the landing tables, the streaming
    checkpoints and the versioned output table.
    """

    name = "kpi_monthly_stream"

    def __init__(self, spark: SparkSession, input_dir: str, work_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.input_dir = input_dir.rstrip("/")
        self.work_dir = work_dir.rstrip("/")
        self.fmt = fmt
        self._lock = threading.Lock()
        self._version = itertools.count(time.time_ns())

    @property
    def landing_dir(self) -> str:
        return f"{self.work_dir}/landing"

    @property
    def output_path(self) -> str:
        return f"{self.work_dir}/{OUTPUT_TABLE}"

    def _stream(self, table: str) -> DataFrame:
        # The table may be one file or a folder of arriving files.  A file
        # source anchors partition discovery at a non-glob path, which must be
        # a folder; a one-character class makes the name a glob that matches
        # exactly the same file or folder.
        path = f"{self.input_dir}/[{table[0]}]{table[1:]}.{self.fmt}"
        return self.spark.readStream.schema(RAW_SCHEMAS[table]).format(self.fmt).load(path)

    def _affected_months(self, table: str, batch: DataFrame) -> DataFrame:
        if table == ORDERS:
            return _purchase_month(batch).select("month").distinct()
        orders = read_landed(self.spark, self.landing_dir, ORDERS)
        ids = batch.select(strip_whitespace(F.col("order_id")).alias("order_id")).distinct()
        return _purchase_month(orders).join(ids, on="order_id", how="left_semi").select("month").distinct()

    def refresh(self, months: DataFrame) -> None:
        """Recompute the given months from everything landed and append them as a new version."""
        with self._lock:
            version = next(self._version)
            src = _LandedSource(self.spark, self.input_dir, self.fmt, landing_dir=self.landing_dir, months=months)
            monthly = kpis.kpi_monthly(MarketplaceTables(src).delivered)
            monthly.withColumn("version", F.lit(version)).write.mode("append").parquet(self.output_path)

    def _handler(self, table: str):
        def handle(batch: DataFrame, epoch_id: int) -> None:
            batch.write.mode("append").parquet(f"{self.landing_dir}/{table}")
            months = self._affected_months(table, batch)
            # Rows that wait for their order count when it lands.
            if table == ORDERS or not months.isEmpty():
                self.refresh(months)

        return handle

    def start(
        self, available_now: bool = True, processing_time: str | None = None, tables: tuple[str, ...] = STREAMED_TABLES
    ) -> list:
        """Start the streaming queries; returns them (call ``awaitTermination`` or ``stop``)."""
        queries = []
        for table in tables:
            writer = (
                self._stream(table)
                .writeStream.foreachBatch(self._handler(table))
                .option("checkpointLocation", f"{self.work_dir}/checkpoints/{table}")
                .queryName(f"{self.name}_{table}_{abs(hash(self.work_dir)) % 10**8}")
            )
            if available_now:
                writer = writer.trigger(availableNow=True)
            elif processing_time:
                writer = writer.trigger(processingTime=processing_time)
            queries.append(writer.start())
        return queries

    def run_available(self) -> None:
        """Process every file available now, then stop (resumes from the checkpoints next time).

        Orders run last: rows that arrive with or before their order cost no
        refresh of their own.  The result does not depend on it, only the number
        of refreshes does.
        """
        first, *rest = STREAMED_TABLES
        for q in self.start(available_now=True, tables=tuple(rest)):
            q.awaitTermination()
        for q in self.start(available_now=True, tables=(first,)):
            q.awaitTermination()

    def result(self) -> DataFrame:
        """The monthly KPI table: the latest version of every month."""
        monthly = kpis.kpi_monthly(MarketplaceTables(RawSource(self.spark, self.input_dir, self.fmt)).delivered)
        versions = _read_or_empty(self.spark, self.output_path, T.StructType([*monthly.schema.fields, T.StructField("version", T.LongType())]))
        cols = [c for c in versions.columns if c not in ("month", "version")]
        latest = versions.groupBy("month").agg(F.max_by(F.struct(*cols), F.col("version")).alias("r"))
        return latest.select("month", *[F.col(f"r.{c}").alias(c) for c in cols]).orderBy("month")


def kpi_monthly_stream(spark: SparkSession, input_dir: str, work_dir: str) -> DataFrame:
    """Bring the streamed monthly KPIs up to date with every file available now and return them."""
    job = MonthlyKpiStream(spark, input_dir, work_dir)
    job.run_available()
    return job.result()
