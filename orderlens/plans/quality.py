"""Data-quality and validation reports over the raw tables and the order master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import pct, round_half_even
from orderlens.operators import profile
from orderlens.plans.master import MarketplaceTables
from orderlens.sources.load import RawSource
from orderlens.sources.schemas import ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, RAW_TABLES, REVIEWS

KEY_FIELDS = (
    "order_id",
    "order_status",
    "customer_state",
    "primary_product_category",
    "primary_seller_state",
    "order_value",
    "payment_type_primary",
    "review_score",
    "delivery_days",
    "estimated_delivery_gap_days",
    "is_late_delivery",
)

# Output tables of the batch job: (name, grain label, expected width).
OUTPUTS = (
    ("orders_master", "one row per order", 50),
    ("delivered_orders_master", None, 50),
    ("order_items_enriched", "one row per order item", 26),
    ("customers_clean", None, 9),
    ("sellers_clean", None, 8),
    ("products_clean", None, 13),
    ("zip_geolocation_lookup", None, 5),
)


def table_profile(src: RawSource) -> DataFrame:
    """Rows, columns, null cells and exact duplicate rows of each raw table as stored, largest first."""
    frames = [profile.table_profile(src.raw(t), t) for t in RAW_TABLES]
    return profile.union_all(frames).orderBy(F.col("rows").desc(), "table")


def schema_listing(src: RawSource) -> DataFrame:
    """Ordered columns of each raw table as stored, with their declared types."""
    frames = [profile.schema_listing(src.spark, src.stored_columns(t), t) for t in RAW_TABLES]
    return profile.union_all(frames).orderBy("table", "position")


def _positive_nulls(src: RawSource, tables: tuple[str, ...]) -> DataFrame:
    frames = []
    for order, t in enumerate(tables):
        frames.append(profile.null_counts(src.raw(t), t).withColumn("__table_order", F.lit(order)))
    return profile.union_all(frames).where(F.col("missing_count") > 0)


def missing_counts(src: RawSource) -> DataFrame:
    """Per raw table and column with at least one null: the null count, largest first within a table."""
    out = _positive_nulls(src, RAW_TABLES)
    return out.orderBy("__table_order", F.col("missing_count").desc(), "position").select(
        "table", "column_name", "missing_count"
    )


def missing_summary(src: RawSource) -> DataFrame:
    """Null counts and percentages of raw orders, reviews and products, stacked in that order."""
    tables = (ORDERS, REVIEWS, PRODUCTS)
    nulls = _positive_nulls(src, tables)
    sizes = profile.union_all(
        [src.raw(t).agg(F.count(F.lit(1)).alias("__rows")).select(F.lit(t).alias("table"), "__rows") for t in tables]
    )
    # One row per table: a fixed, tiny size.
    joined = nulls.join(F.broadcast(sizes), on="table")
    return joined.orderBy("__table_order", F.col("missing_count").desc(), "position").select(
        "column_name",
        "missing_count",
        round_half_even(pct(F.col("missing_count"), F.col("__rows")), 2).alias("missing_pct"),
        "table",
    )


def status_distribution(src: RawSource) -> DataFrame:
    """Loaded orders per status (a null status is its own row), most frequent first."""
    return (
        src.loaded(ORDERS)
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.col("order_count").desc(), F.col("order_status").asc_nulls_last())
    )


def status_when_undelivered(src: RawSource) -> DataFrame:
    """Raw orders with no customer delivery date, per stored (untrimmed) status."""
    return (
        src.raw(ORDERS)
        .where(F.col("order_delivered_customer_date").isNull() & F.col("order_status").isNotNull())
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.col("order_count").desc(), "order_status")
    )


def join_risk(src: RawSource) -> DataFrame:
    """Distinct order ids per raw table and the most items and payments on one order."""
    orders = profile.key_fanout(src.raw(ORDERS), "order_id").select(F.col("unique_keys").alias("orders_unique_order_id"))
    items = profile.key_fanout(src.raw(ORDER_ITEMS), "order_id").select(
        F.col("unique_keys").alias("order_items_unique_order_id"), F.col("max_rows_per_key").alias("max_items_per_order")
    )
    payments = profile.key_fanout(src.raw(PAYMENTS), "order_id").select(
        F.col("unique_keys").alias("payments_unique_order_id"),
        F.col("max_rows_per_key").alias("max_payments_per_order"),
    )
    reviews = profile.key_fanout(src.raw(REVIEWS), "order_id").select(F.col("unique_keys").alias("reviews_unique_order_id"))
    return (
        orders.crossJoin(items)
        .crossJoin(payments)
        .crossJoin(reviews)
        .select(
            "orders_unique_order_id",
            "order_items_unique_order_id",
            "payments_unique_order_id",
            "reviews_unique_order_id",
            "max_items_per_order",
            "max_payments_per_order",
        )
    )


def quality_snapshot(src: RawSource) -> DataFrame:
    """Null counts after the load rule: three order dates, review messages, product categories."""
    orders = src.loaded(ORDERS).agg(
        F.count_if(F.col("order_delivered_customer_date").isNull()).alias("orders_missing_delivery_date"),
        F.count_if(F.col("order_delivered_carrier_date").isNull()).alias("orders_missing_carrier_date"),
        F.count_if(F.col("order_approved_at").isNull()).alias("orders_missing_approval_date"),
    )
    reviews = src.loaded(REVIEWS).agg(
        F.count_if(F.col("review_comment_message").isNull()).alias("reviews_missing_comment_message")
    )
    products = src.loaded(PRODUCTS).agg(
        F.count_if(F.col("product_category_name").isNull()).alias("products_missing_category_name")
    )
    return orders.crossJoin(reviews).crossJoin(products)


def output_counts(t: MarketplaceTables) -> DataFrame:
    """Rows of each output table of the batch job (the two masters counted in one pass)."""
    masters = t.master.agg(
        F.count(F.lit(1)).alias("orders_master"),
        F.count_if(F.col("is_delivered") == 1).alias("delivered_orders_master"),
    )
    counts = [
        masters.select(F.inline(F.array(
            F.struct(F.lit("orders_master").alias("output"), F.col("orders_master").alias("rows")),
            F.struct(F.lit("delivered_orders_master").alias("output"), F.col("delivered_orders_master").alias("rows")),
        ))),
        t.item_fact.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("order_items_enriched").alias("output"), "rows"),
        t.customers.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("customers_clean").alias("output"), "rows"),
        t.sellers.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("sellers_clean").alias("output"), "rows"),
        t.products.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("products_clean").alias("output"), "rows"),
        t.geo_lookup.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("zip_geolocation_lookup").alias("output"), "rows"),
    ]
    return profile.union_all(counts)


def _outputs_frame(t: MarketplaceTables) -> DataFrame:
    spark = t.src.spark
    return spark.createDataFrame(
        [(name, i, grain, width) for i, (name, grain, width) in enumerate(OUTPUTS)],
        "output string, __pos int, grain string, columns long",
    )


def output_manifest(t: MarketplaceTables) -> DataFrame:
    """Rows and columns of each output table, with the grain label of the two facts."""
    meta = _outputs_frame(t)
    return (
        output_counts(t)
        .join(F.broadcast(meta), on="output")
        .orderBy("__pos")
        .select("output", F.col("rows").cast("long").alias("rows"), "columns", "grain")
    )


def master_grain_check(master: DataFrame) -> DataFrame:
    """Rows, distinct order ids and repeated order ids of the order master."""
    g = profile.grain_check(master, "order_id")
    return g.select(
        F.col("rows").alias("rows_in_orders_master"),
        F.col("unique_keys").alias("unique_order_id_in_orders_master"),
        F.col("repeated_keys").alias("duplicate_order_ids_in_orders_master"),
    )


def key_field_nulls(master: DataFrame) -> DataFrame:
    """Null counts of the key analysis fields of the master, zeros included, largest first."""
    nulls = profile.null_counts(master, "order_master", KEY_FIELDS)
    return nulls.orderBy(F.col("missing_count").desc(), "position").select(
        F.col("column_name").alias("field"), F.col("missing_count").alias("null_count")
    )


def post_etl_metrics(master: DataFrame) -> DataFrame:
    """Delivered share; late rate and mean score of delivered orders; commented and incomplete-metadata orders."""
    delivered = F.col("order_status") == F.lit("delivered")
    row = master.agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(delivered).alias("__delivered"),
        F.avg(F.when(delivered, F.col("is_late_delivery"))).alias("__late"),
        F.avg(F.when(delivered, F.col("review_score"))).alias("__score"),
        F.coalesce(F.sum("review_has_comment"), F.lit(0)).cast("long").alias("orders_with_review_comments"),
        F.coalesce(F.sum("contains_missing_product_metadata"), F.lit(0)).cast("long").alias(
            "orders_with_missing_product_metadata"
        ),
    )
    return row.select(
        round_half_even(F.try_divide(F.col("__delivered").cast("double"), F.col("__rows").cast("double")), 4).alias(
            "delivered_share"
        ),
        round_half_even("__late", 4).alias("late_delivery_rate_delivered"),
        round_half_even("__score", 4).alias("avg_review_score_delivered"),
        "orders_with_review_comments",
        "orders_with_missing_product_metadata",
    )


def run_summary(t: MarketplaceTables) -> DataFrame:
    """Long form of the run summary: raw and output shapes, key null counts, status distribution."""
    src = t.src
    raw = profile.union_all(
        [
            src.loaded(name)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit("raw_tables").alias("section"),
                F.lit(name).alias("name"),
                "rows",
                F.lit(len(src.raw(name).columns)).cast("long").alias("columns"),
            )
            for name in RAW_TABLES
        ]
    )
    outputs = output_manifest(t).select(F.lit("processed_outputs").alias("section"), F.col("output").alias("name"), "rows", "columns")
    snap = quality_snapshot(src)
    quality = snap.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("long").alias("rows")) for c in snap.columns])
        )
    ).select(F.lit("data_quality").alias("section"), "name", "rows", F.lit(None).cast("long").alias("columns"))
    statuses = status_distribution(src).select(
        F.lit("order_status_distribution").alias("section"),
        F.col("order_status").alias("name"),
        F.col("order_count").alias("rows"),
        F.lit(None).cast("long").alias("columns"),
    )
    return profile.union_all([raw, outputs, quality, statuses])
