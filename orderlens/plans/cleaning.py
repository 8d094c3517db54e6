"""Cleaned dimensions: zip lookup, products, reviews, customers and sellers.

Each function takes loaded tables (see ``RawSource.loaded``) and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.quantiles import qname, quantile_row
from orderlens.operators.rollups import mode_of
from orderlens.sources.load import RawSource
from orderlens.sources.schemas import (
    CATEGORY_NAMES,
    CUSTOMERS,
    GEOLOCATION,
    ORDERS,
    PRODUCT_MEASURES,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)

GEO_COLUMNS = ("geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state")

CLEAN_PRODUCT_COLUMNS = (
    "product_id",
    "product_category_name",
    *PRODUCT_MEASURES,
    "product_category_name_english",
    "product_category_name_clean",
    "product_volume_cm3",
    "product_has_missing_metadata",
)


def clean_orders(src: RawSource) -> DataFrame:
    """Orders after the load rule: exact repeats dropped, text trimmed, five dates parsed."""
    return src.loaded(ORDERS)


def build_geolocation_lookup(geo: DataFrame) -> DataFrame:
    """Per zip prefix: mean coordinates and the modal city and state (each chosen on its own).

    A hot zip prefix is harmless: the means and the modes aggregate partially
    on the map side, and a mode's buffer holds only the prefix's distinct names.
    """
    return (
        geo.where(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(
            F.avg("geolocation_lat").alias("geolocation_lat"),
            F.avg("geolocation_lng").alias("geolocation_lng"),
            mode_of("geolocation_city").alias("geolocation_city"),
            mode_of("geolocation_state").alias("geolocation_state"),
        )
    )


def geolocation_lookup(src: RawSource) -> DataFrame:
    return build_geolocation_lookup(src.loaded(GEOLOCATION))


def build_clean_products(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Translate categories, flag missing metadata, impute the seven measures with exact medians, add volume."""
    translated = products.join(category_names, on="product_category_name", how="left")
    missing = F.col("product_category_name").isNull()
    for m in PRODUCT_MEASURES:
        missing = missing | F.col(m).isNull()
    flagged = translated.withColumn("product_has_missing_metadata", F.when(missing, 1).otherwise(0).cast("int"))
    # Each median is a scalar subquery: computed once (the optimizer merges the
    # seven into one job) and pruned away entirely when no measure is used.
    medians = quantile_row(products, list(PRODUCT_MEASURES), [0.5])
    imputed = flagged.withColumns(
        {m: F.coalesce(F.col(m), medians.select(qname(m, 0.5)).scalar()) for m in PRODUCT_MEASURES}
    )
    return imputed.select(
        "product_id",
        "product_category_name",
        *PRODUCT_MEASURES,
        "product_category_name_english",
        F.coalesce("product_category_name_english", "product_category_name", F.lit("unknown")).alias(
            "product_category_name_clean"
        ),
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).alias("product_volume_cm3"),
        "product_has_missing_metadata",
    )


def clean_products(src: RawSource) -> DataFrame:
    return build_clean_products(src.loaded(PRODUCTS), src.loaded(CATEGORY_NAMES))


def build_clean_reviews(reviews: DataFrame) -> DataFrame:
    """Fill a missing title with 'no_title' and message with 'no_comment'; flag real comments."""
    filled = reviews.fillna({"review_comment_title": "no_title", "review_comment_message": "no_comment"})
    return filled.withColumn(
        "review_has_comment", (F.col("review_comment_message") != F.lit("no_comment")).cast("int")
    )


def clean_reviews(src: RawSource) -> DataFrame:
    return build_clean_reviews(src.loaded(REVIEWS))


def enrich_with_geography(df: DataFrame, zip_col: str, city_col: str, state_col: str, lookup: DataFrame) -> DataFrame:
    """Rename the zip column, add the four lookup columns; own city/state win, the lookup fills nulls.

    The lookup has one row per zip prefix, so the left join never fans out.
    The planner picks a broadcast when the lookup is small at run time.
    """
    renamed = df.withColumnRenamed(zip_col, "zip_code_prefix").withColumnsRenamed(
        {city_col: f"{city_col}__own", state_col: f"{state_col}__own"}
    )
    joined = renamed.join(lookup, on="zip_code_prefix", how="left")
    return joined.withColumns(
        {
            city_col: F.coalesce(F.col(f"{city_col}__own"), F.col("geolocation_city")),
            state_col: F.coalesce(F.col(f"{state_col}__own"), F.col("geolocation_state")),
        }
    ).drop(f"{city_col}__own", f"{state_col}__own")


def build_clean_customers(customers: DataFrame, lookup: DataFrame) -> DataFrame:
    out = enrich_with_geography(customers, "customer_zip_code_prefix", "customer_city", "customer_state", lookup)
    return out.select(
        "customer_id", "customer_unique_id", "zip_code_prefix", *GEO_COLUMNS, "customer_city", "customer_state"
    )


def clean_customers(src: RawSource) -> DataFrame:
    return build_clean_customers(src.loaded(CUSTOMERS), geolocation_lookup(src))


def build_clean_sellers(sellers: DataFrame, lookup: DataFrame) -> DataFrame:
    out = enrich_with_geography(sellers, "seller_zip_code_prefix", "seller_city", "seller_state", lookup)
    return out.select("seller_id", "zip_code_prefix", *GEO_COLUMNS, "seller_city", "seller_state")


def clean_sellers(src: RawSource) -> DataFrame:
    return build_clean_sellers(src.loaded(SELLERS), geolocation_lookup(src))
