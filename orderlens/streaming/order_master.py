"""The order master kept current while orders, customers, items, payments and reviews stream in.

Arriving rows land in tables split by a hash of their order (or customer) id.  Each
micro-batch finds the orders it touches, recomputes only those from everything landed, by the
same plan as the batch job, and replaces their rows in a keyed table: the parts of the table that
hold them are written anew and a log names the current version of every part.  Readers see the
rows before a batch or after it, never a mix.

Order of arrival does not matter: items, payments or customers may come before their order and
count when it lands.  A batch that is replayed after a failure lands again, which is harmless, as
exactly repeated rows count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.text import strip_whitespace
from orderlens.plans.master import MarketplaceTables
from orderlens.session import store
from orderlens.sources.load import RawSource, dedup_rows, tidy_values
from orderlens.sources.schemas import CUSTOMERS, DATE_COLUMNS, ORDER_ITEMS, ORDERS, PAYMENTS, RAW_SCHEMAS, REVIEWS
from orderlens.streaming.monthly_kpis import MonthlyKpiStream

# Orders come last: rows that wait for their order cost no refresh of their own.
ARRIVING = (CUSTOMERS, ORDER_ITEMS, PAYMENTS, REVIEWS, ORDERS)
KEYS_BY_CUSTOMER = "order_keys"
TRIMMED_KEY = "trimmed_key"
KEYS_SCHEMA = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("order_id", T.StringType())])


@dataclass(frozen=True)
class _TouchedOrders(RawSource):
    """Raw tables for a refresh: of the arriving tables, only the rows of some orders."""

    stream: OrderMasterStream | None = None
    orders: DataFrame | None = None

    def raw(self, table: str) -> DataFrame:
        return self._touched_rows(table).drop(TRIMMED_KEY) if table in ARRIVING else super().raw(table)

    def loaded(self, table: str) -> DataFrame:
        if table not in ARRIVING:
            return super().loaded(table)
        # Equal rows have equal keys, so repeats are found where the search for the keys left the rows.
        return tidy_values(dedup_rows(self._touched_rows(table)).drop(TRIMMED_KEY), DATE_COLUMNS.get(table, ()))

    def _touched_rows(self, table: str) -> DataFrame:
        keys = self.orders.select("order_id").distinct()
        if table == CUSTOMERS:
            headers = self.stream.landed(ORDERS, keys, "order_id")
            keys = headers.select(strip_whitespace("customer_id").alias("customer_id")).where("customer_id IS NOT NULL").distinct()
        return self.stream.landed(table, keys, keys.columns[0])


class OrderMasterStream(MonthlyKpiStream):
    """Incremental order master over streamed files.

    ``input_dir`` holds the nine raw tables, the five arriving ones as files or growing folders.
    ``work_dir`` holds the landed rows, the progress and the keyed table.  ``parts`` sets how many
    parts the tables have; it must stay the same for a ``work_dir``.
    """

    name = "order_master_stream"

    def __init__(self, spark: SparkSession, input_dir: str, work_dir: str, fmt: str = "parquet", parts: int = 32):
        super().__init__(spark, input_dir, work_dir, fmt)
        self.parts = parts
        self.schema = MarketplaceTables(RawSource(spark, input_dir, fmt)).master.schema
        self._written: set[tuple[int, int]] = set()

    def _part(self, key: str):
        return F.pmod(F.xxhash64(strip_whitespace(key)), F.lit(self.parts)).cast("int")

    def _parts_of(self, rows: DataFrame, key: str) -> list[int]:
        """The parts that hold the keys of some rows: at most ``self.parts`` numbers."""
        return [r[0] for r in rows.select(self._part(key)).distinct().collect()]

    def _land(self, rows: DataFrame, table: str, key: str) -> None:
        rows.withColumn("part", self._part(key)).write.mode("append").partitionBy("part").parquet(f"{self.landing_dir}/{table}")

    def landed(self, table: str, keys: DataFrame, key: str) -> DataFrame:
        """All landed rows of a table with one of the (trimmed) keys, which they also have as ``TRIMMED_KEY``.

        Only the parts that hold keys are read.
        """
        schema = RAW_SCHEMAS.get(table, KEYS_SCHEMA)
        try:
            rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("part", T.IntegerType())])).parquet(f"{self.landing_dir}/{table}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
        rows = rows.where(F.col("part").isin(self._parts_of(keys, key))).drop("part")
        return rows.withColumn(TRIMMED_KEY, strip_whitespace(key)).join(keys.select(F.col(key).alias(TRIMMED_KEY)), TRIMMED_KEY, "left_semi")

    def _touched(self, table: str, batch: DataFrame) -> DataFrame:
        """Ids of the landed orders that a batch adds to."""
        key = "customer_id" if table == CUSTOMERS else "order_id"
        keys = batch.select(strip_whitespace(key).alias(key)).where(F.col(key).isNotNull()).distinct()
        found = self.landed(KEYS_BY_CUSTOMER if table == CUSTOMERS else ORDERS, keys, key)
        return found.select(strip_whitespace("order_id").alias("order_id")).distinct()

    def current_versions(self) -> dict[int, int]:
        """The current version of each part of the keyed table that has rows."""
        try:
            log = self.spark.read.schema("part int, version long").parquet(f"{self.work_dir}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["part"]: r["version"] for r in log.groupBy("part").agg(F.max("version").alias("version")).collect()}

    def _read(self, versions: dict[int, int]) -> DataFrame:
        paths = [f"{self.work_dir}/order_master/version={v}/part={p}" for p, v in versions.items()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def refresh(self, orders: DataFrame) -> None:
        """Recompute some orders from everything landed and replace their rows in the keyed table."""
        with self._lock:
            orders = store(orders, "touched-orders")
            parts = self._parts_of(orders, "order_id")
            if not parts:
                return
            before = self.current_versions()
            replaced = {p: v for p, v in before.items() if p in parts}
            source = _TouchedOrders(self.spark, self.input_dir, self.fmt, stream=self, orders=orders)
            rows = self._read(replaced).join(orders, "order_id", "left_anti").select(self.schema.names)
            rows = rows.unionByName(MarketplaceTables(source).master).withColumn("part", self._part("order_id"))
            version = next(self._version)
            # One task for each part, so that a part is one file.
            rows.repartition("part").write.partitionBy("part").parquet(f"{self.work_dir}/order_master/version={version}")
            log = self.spark.createDataFrame([(p, version) for p in parts], "part int, version long")
            log.coalesce(1).write.mode("append").parquet(f"{self.work_dir}/versions")
            self._remove(replaced)
            self._written |= {(p, version) for p in parts}

    def _remove(self, versions: dict[int, int]) -> None:
        """Remove replaced parts that this object wrote; those of earlier runs stay for the owner of the folder."""
        for part in self._written & set(versions.items()):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.work_dir}/order_master/version={part[1]}/part={part[0]}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(part)

    def _handler(self, table: str):
        def handle(batch: DataFrame, epoch_id: int) -> None:
            self._land(batch, table, "customer_id" if table == CUSTOMERS else "order_id")
            if table == ORDERS:
                self._land(batch.select(KEYS_SCHEMA.names), KEYS_BY_CUSTOMER, "customer_id")
            self.refresh(self._touched(table, batch))

        return handle

    def run_available(self) -> None:
        """Take in every file available now, then stop; the next run goes on from there."""
        for table in ARRIVING:
            for query in self.start(available_now=True, tables=(table,)):
                query.awaitTermination()

    def result(self) -> DataFrame:
        """The current rows of every order."""
        return self._read(self.current_versions())


def order_master_stream(spark: SparkSession, input_dir: str, work_dir: str) -> DataFrame:
    """Bring the streamed order master up to date with every file available now and return it."""
    job = OrderMasterStream(spark, input_dir, work_dir)
    job.run_available()
    return job.result()
