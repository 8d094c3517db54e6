"""The item fact, the per-order rollups and the one-row-per-order master table.

Every one-to-many child (items, payments, reviews) is aggregated to one row per
order *before* it is joined, so the master keeps the grain of the orders.  The
three rollups come out of aggregations hash-partitioned on ``order_id``; the
planner joins them to the orders without shuffling them again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.timefmt import calendar_columns, duration_days
from orderlens.operators.rollups import mode_of, sum_or_zero
from orderlens.plans import cleaning
from orderlens.sources.load import RawSource
from orderlens.sources.schemas import CUSTOMERS, GEOLOCATION, ORDER_ITEMS, ORDERS, PAYMENTS, REVIEWS

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
CUSTOMER_COLUMNS = (
    "customer_unique_id",
    "zip_code_prefix",
    "geolocation_lat",
    "geolocation_lng",
    "geolocation_city",
    "geolocation_state",
    "customer_city",
    "customer_state",
)
ITEM_ROLLUP_COLUMNS = (
    "item_count",
    "unique_products",
    "unique_sellers",
    "total_price",
    "total_freight",
    "avg_item_price",
    "max_item_price",
    "primary_product_category",
    "primary_seller_state",
    "contains_missing_product_metadata",
)
PAYMENT_ROLLUP_COLUMNS = (
    "payment_records",
    "payment_value_total",
    "payment_installments_max",
    "payment_type_primary",
    "payment_types_count",
)
REVIEW_ROLLUP_COLUMNS = ("review_score", "review_has_comment", "review_created_at", "review_answered_at")
DERIVED_COLUMNS = (
    "order_purchase_date",
    "order_purchase_month",
    "order_purchase_quarter",
    "order_purchase_year",
    "purchase_weekday",
    "delivery_days",
    "approval_lag_days",
    "carrier_lag_days",
    "estimated_delivery_gap_days",
    "is_delivered",
    "is_canceled",
    "is_late_delivery",
    "order_value",
    "payment_gap_value",
    "review_label",
)
MASTER_COLUMNS = (
    *ORDER_COLUMNS,
    *CUSTOMER_COLUMNS,
    *ITEM_ROLLUP_COLUMNS,
    *PAYMENT_ROLLUP_COLUMNS,
    *REVIEW_ROLLUP_COLUMNS,
    *DERIVED_COLUMNS,
)
ITEM_FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
    *cleaning.CLEAN_PRODUCT_COLUMNS[1:],
    "zip_code_prefix",
    *cleaning.GEO_COLUMNS,
    "seller_city",
    "seller_state",
)

# Review labels by filled score: (lower, upper] bounds, right-closed bins.
REVIEW_LABEL_BINS = (
    (-0.1, 0.1, "no_review"),
    (0.1, 2.0, "poor"),
    (2.0, 3.0, "neutral"),
    (3.0, 4.0, "good"),
    (4.0, 5.0, "excellent"),
)


def build_order_items_fact(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Each item with its cleaned product and seller attributes (26 columns).

    Products and sellers hold one row per id, so neither join fans out.  A hot
    seller or product only skews the join's partitions; adaptive execution
    either broadcasts the small dimension or splits the skewed partition.
    """
    joined = items.join(products, on="product_id", how="left").join(sellers, on="seller_id", how="left")
    return joined.select(*ITEM_FACT_COLUMNS)


def aggregate_order_items(fact: DataFrame) -> DataFrame:
    """Per order: counts, price and freight totals, mean and max price, modal category and seller state."""
    # Once an order's items are together, the highest rank among its ids is the number of different ones;
    # counting them in the aggregation would shuffle every item three times.
    together = fact.where(F.col("order_id").isNotNull()).repartition("order_id")
    ranks = {
        f"{c}__rank": F.when(F.col(c).isNotNull(), F.dense_rank().over(Window.partitionBy("order_id").orderBy(F.col(c).asc_nulls_last())))
        for c in ("product_id", "seller_id")
    }
    return (
        together.withColumns(ranks)
        .groupBy("order_id")
        .agg(
            F.count("order_item_id").alias("item_count"),
            F.coalesce(F.max("product_id__rank"), F.lit(0)).cast("long").alias("unique_products"),
            F.coalesce(F.max("seller_id__rank"), F.lit(0)).cast("long").alias("unique_sellers"),
            sum_or_zero("price").alias("total_price"),
            sum_or_zero("freight_value").alias("total_freight"),
            F.avg("price").alias("avg_item_price"),
            F.max("price").alias("max_item_price"),
            mode_of("product_category_name_clean").alias("primary_product_category"),
            mode_of("seller_state").alias("primary_seller_state"),
            F.max("product_has_missing_metadata").alias("contains_missing_product_metadata"),
        )
    )


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Per order: record count, total value, max instalments, modal and distinct payment types."""
    return (
        payments.where(F.col("order_id").isNotNull())
        .repartition("order_id")
        .groupBy("order_id")
        .agg(
            F.count("payment_sequential").alias("payment_records"),
            sum_or_zero("payment_value").alias("payment_value_total"),
            F.max("payment_installments").alias("payment_installments_max"),
            mode_of("payment_type").alias("payment_type_primary"),
            F.count_distinct("payment_type").alias("payment_types_count"),
        )
    )


def aggregate_reviews(reviews: DataFrame) -> DataFrame:
    """Per order: mean score, any comment, first creation and last answer time (every review row counts)."""
    return (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.avg("review_score").alias("review_score"),
            F.max("review_has_comment").alias("review_has_comment"),
            F.min("review_creation_date").alias("review_created_at"),
            F.max("review_answer_timestamp").alias("review_answered_at"),
        )
    )


def review_label(score: Column) -> Column:
    label = F.lit(None).cast("string")
    for lower, upper, name in reversed(REVIEW_LABEL_BINS):
        label = F.when((score > lower) & (score <= upper), F.lit(name)).otherwise(label)
    return label


def derive_order_features(df: DataFrame) -> DataFrame:
    """Add the 15 derived columns and replace ``review_score`` by its filled value (0 when unreviewed)."""
    delivered = F.col("order_status") == F.lit("delivered")
    gap = duration_days("order_delivered_customer_date", "order_estimated_delivery_date")
    order_value = F.coalesce(F.col("total_price"), F.lit(0.0)) + F.coalesce(F.col("total_freight"), F.lit(0.0))
    filled_score = F.coalesce(F.col("review_score"), F.lit(0.0))
    return df.withColumns(
        {
            **calendar_columns("order_purchase_timestamp"),
            "delivery_days": duration_days("order_delivered_customer_date", "order_purchase_timestamp"),
            "approval_lag_days": duration_days("order_approved_at", "order_purchase_timestamp"),
            "carrier_lag_days": duration_days("order_delivered_carrier_date", "order_approved_at"),
            "estimated_delivery_gap_days": gap,
            "is_delivered": F.when(delivered, 1).otherwise(0).cast("int"),
            "is_canceled": F.when(F.col("order_status") == F.lit("canceled"), 1).otherwise(0).cast("int"),
            "is_late_delivery": F.when(delivered & (gap > 0), 1).otherwise(0).cast("int"),
            "order_value": order_value,
            "payment_gap_value": F.col("payment_value_total") - order_value,
            "review_score": filled_score,
            "review_label": review_label(filled_score),
        }
    )


def build_order_master(
    orders: DataFrame,
    customers: DataFrame,
    items_rollup: DataFrame,
    payments_rollup: DataFrame,
    reviews_rollup: DataFrame,
) -> DataFrame:
    """Orders left-joined to the three order-grain rollups, then to customers; 50 columns.

    The rollups join first on ``order_id`` (they are already partitioned on it),
    the customers last.  A customer_id with several customer rows repeats its
    order once per row, as a plain left join does.
    """
    by_order = (
        orders.join(items_rollup, on="order_id", how="left")
        .join(payments_rollup, on="order_id", how="left")
        .join(reviews_rollup, on="order_id", how="left")
    )
    with_customer = by_order.join(customers, on="customer_id", how="left")
    return derive_order_features(with_customer).select(*MASTER_COLUMNS)


class MarketplaceTables:
    """All intermediate tables of the batch job, built lazily from one raw source.

    Each plan is built once per instance and reused (DataFrames are immutable
    plans; nothing is cached or executed here).
    """

    def __init__(self, src: RawSource):
        self.src = src

    @cached_property
    def orders(self) -> DataFrame:
        return self.src.loaded(ORDERS)

    @cached_property
    def geo_lookup(self) -> DataFrame:
        return cleaning.build_geolocation_lookup(self.src.loaded(GEOLOCATION))

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.src)

    @cached_property
    def sellers(self) -> DataFrame:
        return cleaning.build_clean_sellers(self.src.loaded("sellers"), self.geo_lookup)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.build_clean_customers(self.src.loaded(CUSTOMERS), self.geo_lookup)

    @cached_property
    def reviews(self) -> DataFrame:
        return cleaning.build_clean_reviews(self.src.loaded(REVIEWS))

    @cached_property
    def item_fact(self) -> DataFrame:
        return build_order_items_fact(self.src.loaded(ORDER_ITEMS), self.products, self.sellers)

    @cached_property
    def items_rollup(self) -> DataFrame:
        return aggregate_order_items(self.item_fact)

    @cached_property
    def payments_rollup(self) -> DataFrame:
        return aggregate_payments(self.src.loaded(PAYMENTS))

    @cached_property
    def reviews_rollup(self) -> DataFrame:
        return aggregate_reviews(self.reviews)

    @cached_property
    def master(self) -> DataFrame:
        return build_order_master(
            self.orders, self.customers, self.items_rollup, self.payments_rollup, self.reviews_rollup
        )

    @cached_property
    def delivered(self) -> DataFrame:
        return delivered_orders(self.master)


def delivered_orders(master: DataFrame) -> DataFrame:
    """Master rows of delivered orders.  The predicate is on the order status itself, so the
    optimizer evaluates it before the joins."""
    return master.where(F.col("order_status") == F.lit("delivered"))
