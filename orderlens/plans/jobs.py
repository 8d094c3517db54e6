"""Whole jobs: the batch ETL, the KPI export, and the audit / validation / analysis reports.

``etl_run`` and ``kpi_export`` write their outputs and return one row per
written table, counted from the files just written.  The report jobs return
one long table of every figure they compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.profile import union_all
from orderlens.plans import explore, kpis, quality, stats
from orderlens.plans.master import MarketplaceTables
from orderlens.sources import sinks
from orderlens.sources.load import RawSource, StoredSource

# Written outputs of the batch job, in order: name -> builder.
ETL_OUTPUTS: tuple[tuple[str, Callable[[MarketplaceTables], DataFrame]], ...] = (
    ("orders_master", lambda t: t.master),
    ("delivered_orders_master", lambda t: t.delivered),
    ("order_items_enriched", lambda t: t.item_fact),
    ("customers_clean", lambda t: t.customers),
    ("sellers_clean", lambda t: t.sellers),
    ("products_clean", lambda t: t.products),
    ("zip_geolocation_lookup", lambda t: t.geo_lookup),
)
# The same outputs, as attributes of the tables, each after those it is made of.
PARTS_FIRST = (
    ("zip_geolocation_lookup", "geo_lookup"),
    ("customers_clean", "customers"),
    ("sellers_clean", "sellers"),
    ("products_clean", "products"),
    ("order_items_enriched", "item_fact"),
    ("orders_master", "master"),
    ("delivered_orders_master", "delivered"),
)
SUMMARY_NAME = "etl_summary"

# Fixed notes carried by the run summary document.
RECOMMENDED_ANALYSIS_TABLE = "delivered_orders_master"
RECOMMENDED_DASHBOARD_TABLE = "orders_master"
USAGE_NOTES = (
    "Orders without a review have review_score 0 and review_label no_review; filter on the label before averaging scores.",
    "Orders without a readable purchase date have no month, so monthly tables leave them out and order counts differ.",
    "A customer id with several customer rows repeats its order in both masters; count distinct order_id where that matters."
)


def _written_counts(
    spark: SparkSession, base_dir: str, run_id: str, schemas: dict[str, T.StructType], fmt: str = "parquet"
) -> DataFrame:
    """(output, rows, columns) of one run's tables, counted from the stored files (lazy)."""
    frames = []
    for name, schema in schemas.items():
        df = sinks.read_run(spark, base_dir, run_id, name, schema=schema, fmt=fmt)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("output"), "rows", F.lit(len(df.columns)).cast("long").alias("columns")
            )
        )
    return union_all(frames)


def summary_document(summary_long: DataFrame) -> DataFrame:
    """Fold the long run summary into one row of nested maps (the JSON document)."""
    shape = F.struct(F.col("rows").alias("rows"), F.col("columns").alias("columns"))
    key = F.coalesce(F.col("name"), F.lit("null"))
    doc = summary_long.agg(
        F.map_from_entries(F.collect_list(F.when(F.col("section") == "raw_tables", F.struct(key, shape)))).alias("raw_tables"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("section") == "data_quality", F.struct(key, F.col("rows"))))
        ).alias("data_quality"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("section") == "processed_outputs", F.struct(key, shape)))
        ).alias("processed_outputs"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("section") == "order_status_distribution", F.struct(key, F.col("rows"))))
        ).alias("order_status_distribution"),
    )
    return doc.select(
        "raw_tables",
        "data_quality",
        "processed_outputs",
        F.lit(RECOMMENDED_ANALYSIS_TABLE).alias("recommended_analysis_table"),
        F.lit(RECOMMENDED_DASHBOARD_TABLE).alias("recommended_dashboard_table"),
        F.create_map(
            F.lit("orders_master"), F.lit("one row per order"),
            F.lit("order_items_enriched"), F.lit("one row per order item"),
        ).alias("join_granularity"),
        "order_status_distribution",
        F.array(*[F.lit(n) for n in USAGE_NOTES]).alias("usage_notes"),
    )


def etl_run(spark: SparkSession, input_dir: str, output_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load, clean and join the nine raw tables; write the seven outputs and the run summary.

    Every output goes to a new run folder and the run is committed only after
    all of them (see ``orderlens.sources.sinks``).  Each raw table is loaded
    once, and Parquet outputs that others are made of are written first and
    read back, so every join runs once and later steps restart from stored
    files rather than the whole lineage when executors are lost.
    """
    t = MarketplaceTables(StoredSource(spark, input_dir))
    out = output_dir.rstrip("/")
    run_id = sinks.new_run_id()
    schemas = {}
    for name, part in PARTS_FIRST:
        schemas[name] = sinks.write_run(getattr(t, part), out, run_id, name, fmt)
        # The delivered master always comes from the stored one; text formats may change values of the other parts.
        if fmt == "parquet" or part == "master":
            setattr(t, part, sinks.read_run(spark, out, run_id, name, schema=schemas[name], fmt=fmt))
    schemas = {name: schemas[name] for name, _ in ETL_OUTPUTS}
    written = _written_counts(spark, out, run_id, schemas, fmt)
    summary = _run_summary_from_written(t, written)
    sinks.write_run(summary_document(summary).coalesce(1), out, run_id, SUMMARY_NAME, "json")
    sinks.commit_run(spark, out, run_id, [*schemas, SUMMARY_NAME])
    return written


def _run_summary_from_written(t: MarketplaceTables, written: DataFrame) -> DataFrame:
    long = quality.run_summary(t)
    others = long.where(F.col("section") != "processed_outputs")
    outputs = written.select(F.lit("processed_outputs").alias("section"), F.col("output").alias("name"), "rows", "columns")
    return others.unionByName(outputs)


KPI_OUTPUTS = (
    "kpi_monthly",
    "kpi_by_category",
    "kpi_by_state",
    "kpi_by_payment_type",
    "kpi_by_seller_state",
    "dashboard_dataset",
)


def kpi_export(
    spark: SparkSession,
    output_dir: str,
    masters_dir: str | None = None,
    input_dir: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Compute the five KPI tables and the dashboard table, write all six, return what was written.

    Reads the latest committed masters of ``etl_run`` under ``masters_dir``
    (timestamps typed by the stored schema), or first runs the batch job on the
    raw tables in ``input_dir`` into ``<output_dir>/masters``.
    """
    out = output_dir.rstrip("/")
    if masters_dir is None:
        if input_dir is None:
            raise ValueError("give masters_dir (outputs of etl_run) or input_dir (raw tables)")
        masters_dir = f"{out}/masters"
        etl_run(spark, input_dir, masters_dir, fmt).collect()
    master = sinks.read_latest(spark, masters_dir, "orders_master", fmt=fmt)
    delivered = sinks.read_latest(spark, masters_dir, "delivered_orders_master", fmt=fmt)
    run_id = sinks.new_run_id()
    tables = {
        "kpi_monthly": kpis.kpi_monthly(delivered),
        "kpi_by_category": kpis.kpi_by_category(delivered),
        "kpi_by_state": kpis.kpi_by_state(delivered),
        "kpi_by_payment_type": kpis.kpi_by_payment_type(delivered),
        "kpi_by_seller_state": kpis.kpi_by_seller_state(delivered),
    }
    schemas = {}
    for name, df in tables.items():
        # One row per month / category / state / type: a single file each.
        schemas[name] = sinks.write_run(df.coalesce(1), out, run_id, name, fmt)
    stored_monthly = sinks.read_run(spark, out, run_id, "kpi_monthly", schema=schemas["kpi_monthly"], fmt=fmt)
    schemas["dashboard_dataset"] = sinks.write_run(
        kpis.dashboard_dataset(master, stored_monthly), out, run_id, "dashboard_dataset", fmt
    )
    sinks.commit_run(spark, out, run_id, KPI_OUTPUTS)
    return _written_counts(spark, out, run_id, schemas, fmt)


# --- report jobs: every figure as one long table --------------------------------

REPORT_SCHEMA = "report string, item string, metric string, value double, text string"


def long_report(df: DataFrame, report: str, item_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot a small report into (report, item, metric, value, text) rows.

    Numeric columns fill ``value``, others ``text``; ``item`` joins the values of
    ``item_cols`` with '|' (empty for one-row reports).
    """
    item = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in item_cols]) if item_cols else F.lit("")
    entries = []
    for f in df.schema.fields:
        if f.name in item_cols:
            continue
        numeric = isinstance(f.dataType, (T.NumericType, T.BooleanType))
        value = F.col(f.name).cast("double") if numeric else F.lit(None).cast("double")
        text = F.lit(None).cast("string") if numeric else F.col(f.name).cast("string")
        entries.append(F.struct(F.lit(f.name).alias("metric"), value.alias("value"), text.alias("text")))
    return df.select(F.lit(report).alias("report"), item.alias("item"), F.inline(F.array(*entries)))


def raw_audit(src: RawSource) -> DataFrame:
    """Profile, missing values, status counts, undelivered statuses and join fan-out risk of the raw tables."""
    return union_all(
        [
            long_report(quality.table_profile(src), "table_profile", ["table"]),
            long_report(quality.missing_summary(src), "missing_summary", ["table", "column_name"]),
            long_report(quality.status_distribution(src), "status_distribution", ["order_status"]),
            long_report(quality.status_when_undelivered(src), "status_when_undelivered", ["order_status"]),
            long_report(quality.join_risk(src), "join_risk"),
        ]
    )


def join_validation(t: MarketplaceTables) -> DataFrame:
    """One-row-per-order check and key-field null counts of the built master."""
    master = t.master
    return union_all(
        [
            long_report(quality.master_grain_check(master), "master_grain_check"),
            long_report(quality.key_field_nulls(master), "key_field_nulls", ["field"]),
        ]
    )


def eda_report(delivered: DataFrame) -> DataFrame:
    """Coverage, distributions, outliers, monthly, state, review, payment and weekday summaries, correlations."""
    return union_all(
        [
            long_report(explore.date_coverage(delivered), "date_coverage"),
            long_report(explore.describe_numeric(delivered), "describe_numeric", ["column_name"]),
            long_report(explore.iqr_outliers(delivered), "iqr_outliers", ["column_name"]),
            long_report(explore.monthly_volume(delivered), "monthly_volume", ["month"]),
            long_report(explore.peak_month(delivered), "peak_month", ["month"]),
            long_report(explore.order_value_histogram(delivered), "order_value_histogram", ["bin"]),
            long_report(explore.order_value_box_stats(delivered), "order_value_box_stats"),
            long_report(explore.order_value_summary(delivered), "order_value_summary"),
            long_report(explore.top_categories(delivered), "top_categories", ["product_category"]),
            long_report(explore.top_states(delivered), "top_states", ["state"]),
            long_report(explore.delivery_histogram(delivered), "delivery_histogram", ["bin"]),
            long_report(explore.delivery_sla(delivered), "delivery_sla"),
            long_report(explore.review_distribution(delivered), "review_distribution", ["review_score"]),
            long_report(explore.review_by_top_states(delivered), "review_by_top_states", ["state"]),
            long_report(
                explore.review_histogram_by_lateness(delivered), "review_histogram_by_lateness", ["is_late_delivery", "bin"]
            ),
            long_report(explore.review_gap_by_lateness(delivered), "review_gap_by_lateness"),
            long_report(explore.payment_summary(delivered), "payment_summary", ["payment_type"]),
            long_report(explore.weekday_volume(delivered), "weekday_volume", ["weekday_index", "weekday"]),
            long_report(explore.weekend_share(delivered), "weekend_share"),
            long_report(stats.correlation_matrix(delivered), "correlation_matrix", ["col_a", "col_b"]),
        ]
    )


def stats_report(delivered: DataFrame) -> DataFrame:
    """Ranked correlations, Welch test, effect size, ANOVA, Kruskal-Wallis, category scores, regression, late states."""
    return union_all(
        [
            long_report(stats.ranked_correlations(delivered), "ranked_correlations", ["target", "variable"]),
            long_report(stats.welch_t_test(delivered), "welch_t_test"),
            long_report(stats.cohens_d(delivered), "cohens_d"),
            long_report(stats.anova_oneway(delivered), "anova_payment_value"),
            long_report(stats.payment_value_stats(delivered), "payment_value_stats", ["payment_type"]),
            long_report(stats.kruskal_wallis(delivered), "kruskal_wallis_categories"),
            long_report(stats.category_review_stats(delivered), "category_review_stats", ["product_category"]),
            long_report(stats.ols_coefficients(delivered), "ols_coefficients", ["term"]),
            long_report(stats.ols_fit_stats(delivered), "ols_fit_stats"),
            long_report(stats.ols_diagnostics(delivered), "ols_diagnostics"),
            long_report(explore.worst_late_states(delivered), "worst_late_states", ["state"]),
        ]
    )
