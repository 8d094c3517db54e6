"""Values that loading would lose without notice, and orders whose money does not add up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numeric import round_half_even
from orderlens.functions.text import strip_whitespace
from orderlens.functions.timefmt import parse_timestamp_text
from orderlens.sources import sinks
from orderlens.sources.load import RawSource, dedup_rows
from orderlens.sources.schemas import CUSTOMERS, DATE_COLUMNS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS, SELLERS

# (table, id column, parent table): every non-null id must occur in the parent's column of that name.
PARENTS = (
    (ORDER_ITEMS, "order_id", ORDERS),
    (PAYMENTS, "order_id", ORDERS),
    (REVIEWS, "order_id", ORDERS),
    (ORDERS, "customer_id", CUSTOMERS),
    (ORDER_ITEMS, "product_id", PRODUCTS),
    (ORDER_ITEMS, "seller_id", SELLERS),
)
QUARANTINE = "load_rejects"


def _rejected(rows: DataFrame, table: str, column: str, problem: str) -> DataFrame:
    return rows.select(
        F.lit(table).alias("source_table"), F.lit(column).alias("column_name"), F.lit(problem).alias("problem"),
        strip_whitespace("order_id").alias("order_id"), F.col(column).alias("value"),
    )


def load_rejects(src: RawSource) -> DataFrame:
    """One row per stored value that loading cannot use: unreadable dates, and ids without a parent row.

    Exactly repeated rows count once; a row with several such values gives several rows.
    """
    found = []
    for table in (ORDERS, ORDER_ITEMS, REVIEWS):
        rows = dedup_rows(src.raw(table))
        for column in DATE_COLUMNS[table]:
            unreadable = F.col(column).isNotNull() & parse_timestamp_text(strip_whitespace(column)).isNull()
            found.append(_rejected(rows.where(unreadable), table, column, "bad_date"))
    for table, column, parent in PARENTS:
        known = src.raw(parent).select(strip_whitespace(column).alias("known")).distinct()
        rows = dedup_rows(src.raw(table)).where(F.col(column).isNotNull())
        found.append(_rejected(rows.join(known, strip_whitespace(F.col(column)) == F.col("known"), "left_anti"), table, column, "no_match"))
    return reduce(DataFrame.unionByName, found)


def quarantine(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the rejected values as the current quarantine table under ``output_dir`` and read it back."""
    run = sinks.new_run_id()
    schema = sinks.write_run(load_rejects(RawSource(spark, input_dir)), output_dir, run, QUARANTINE)
    sinks.commit_run(spark, output_dir, run, [QUARANTINE])
    return sinks.read_run(spark, output_dir, run, QUARANTINE, schema)


def payment_reconciliation(orders: DataFrame, items_rollup: DataFrame, payments_rollup: DataFrame) -> DataFrame:
    """Orders without an order row, items or payments, or whose payments differ from their value.

    The gap is payments less order value, rounded to cents.
    """
    headers = orders.where("order_id IS NOT NULL").groupBy("order_id").agg(F.min("order_status").alias("order_status"), F.lit(True).alias("known"))
    items = items_rollup.select("order_id", "item_count", (F.col("total_price") + F.col("total_freight")).alias("value"))
    payments = payments_rollup.select("order_id", "payment_records", "payment_value_total")
    every = headers.join(items, "order_id", "full").join(payments, "order_id", "full")
    every = every.withColumn("order_value", F.coalesce("value", F.lit(0.0)))
    every = every.withColumn("payment_gap_value", round_half_even(F.col("payment_value_total") - F.col("order_value"), 2))
    return every.where("known IS NULL OR value IS NULL OR payment_value_total IS NULL OR payment_gap_value <> 0").select(
        "order_id", "order_status",
        F.coalesce("item_count", F.lit(0)).alias("item_count"),
        F.coalesce("payment_records", F.lit(0)).alias("payment_records"),
        "order_value", "payment_value_total", "payment_gap_value",
    )
