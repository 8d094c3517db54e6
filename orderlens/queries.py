"""Named queries: one ``(spark, input_dir) -> DataFrame`` function per report.

``input_dir`` is the folder holding the nine raw marketplace tables, one
Parquet file or directory per table named after the table.  Most
functions are lazy: they return the DataFrame plan and run nothing until an action.  Jobs that
write, streams, and reports that learn from the data or go over it several times run Spark jobs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import baskets, cleaning, customers, explore, forecast, fulfilment, jobs, kpis, lateness, master, promise, quality, rejects, sellers, stats
from orderlens.session import job_dir, store
from orderlens.streaming import monthly_kpis, order_master as master_stream
from orderlens.sources.load import RawSource
from orderlens.sources.schemas import ORDER_ITEMS


def source(spark: SparkSession, input_dir: str) -> RawSource:
    return RawSource(spark, input_dir)


def tables(spark: SparkSession, input_dir: str) -> master.MarketplaceTables:
    """The table plans of one input folder.  Built for each call: a plan reads only the files it was built on."""
    return master.MarketplaceTables(source(spark, input_dir))


def stored_delivered(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    """The delivered master (or some columns of it), written to the shared folder once and read back.

    For reports that go over it many times: the joins behind it run once.
    """
    delivered = tables(spark, input_dir).delivered
    return store(delivered.select(*columns) if columns else delivered, "delivered")


# --- cleaning and the master table -----------------------------------------


def clean_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw orders after the load rule."""
    return cleaning.clean_orders(source(spark, input_dir))


def geolocation_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Zip lookup: mean coordinates and modal city and state per zip prefix."""
    return tables(spark, input_dir).geo_lookup


def clean_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Products with English category, missing-metadata flag, median-imputed measures and volume."""
    return tables(spark, input_dir).products


def clean_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reviews with placeholder title/message and a has-comment flag."""
    return tables(spark, input_dir).reviews


def clean_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customers enriched with zip geography."""
    return tables(spark, input_dir).customers


def clean_sellers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sellers enriched with zip geography."""
    return tables(spark, input_dir).sellers


def order_items_enriched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Item fact: each item with its product and seller attributes."""
    return tables(spark, input_dir).item_fact


def order_items_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per-order item rollup."""
    return tables(spark, input_dir).items_rollup


def payments_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per-order payment rollup."""
    return tables(spark, input_dir).payments_rollup


def reviews_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per-order review rollup."""
    return tables(spark, input_dir).reviews_rollup


def order_derived_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """order_id with the 15 derived columns of the master."""
    return tables(spark, input_dir).master.select("order_id", *master.DERIVED_COLUMNS)


def order_master(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per order (all statuses), 50 columns."""
    return tables(spark, input_dir).master


def delivered_master(spark: SparkSession, input_dir: str) -> DataFrame:
    """The master restricted to delivered orders."""
    return tables(spark, input_dir).delivered


# --- KPIs --------------------------------------------------------------------


def kpi_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly KPIs of delivered orders."""
    return kpis.kpi_monthly(tables(spark, input_dir).delivered)


def kpi_monthly_recent(spark: SparkSession, input_dir: str) -> DataFrame:
    """The last six months of the monthly KPIs."""
    return kpis.kpi_monthly_recent(tables(spark, input_dir).delivered)


def kpi_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """KPIs per primary product category."""
    return kpis.kpi_by_category(tables(spark, input_dir).delivered)


def kpi_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """KPIs per customer state."""
    return kpis.kpi_by_state(tables(spark, input_dir).delivered)


def kpi_by_payment_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """KPIs and shares per primary payment type."""
    return kpis.kpi_by_payment_type(tables(spark, input_dir).delivered)


def kpi_by_seller_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delivery KPIs per seller state with at least 100 orders."""
    return kpis.kpi_by_seller_state(tables(spark, input_dir).delivered)


def kpi_headline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Headline figures of delivered orders."""
    return kpis.kpi_headline(tables(spark, input_dir).delivered)


def dashboard_dataset(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every order with its month's delivered-order benchmarks."""
    t = tables(spark, input_dir)
    return kpis.dashboard_dataset(t.master, kpis.kpi_monthly(t.delivered))


def repeat_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders, revenue and days between orders per person."""
    return kpis.repeat_customers(tables(spark, input_dir).delivered)


# --- data quality --------------------------------------------------------------


def table_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows, columns, null cells and duplicate rows of each raw table."""
    return quality.table_profile(source(spark, input_dir))


def schema_listing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ordered columns and types of each raw table."""
    return quality.schema_listing(source(spark, input_dir))


def missing_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Positive null counts per raw table and column."""
    return quality.missing_counts(source(spark, input_dir))


def missing_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Null counts and percentages of raw orders, reviews and products."""
    return quality.missing_summary(source(spark, input_dir))


def status_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Loaded orders per status."""
    return quality.status_distribution(source(spark, input_dir))


def status_when_undelivered(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw orders without a delivery date, per stored status."""
    return quality.status_when_undelivered(source(spark, input_dir))


def join_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join fan-out risk of the order-keyed raw tables."""
    return quality.join_risk(source(spark, input_dir))


def quality_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Key null counts after the load rule."""
    return quality.quality_snapshot(source(spark, input_dir))


def output_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows and columns of each output table of the batch job."""
    return quality.output_manifest(tables(spark, input_dir))


def master_grain_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-row-per-order check of the master."""
    return quality.master_grain_check(tables(spark, input_dir).master)


def key_field_nulls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Null counts of the key analysis fields of the master."""
    return quality.key_field_nulls(tables(spark, input_dir).master)


def post_etl_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sanity metrics of the built master."""
    return quality.post_etl_metrics(tables(spark, input_dir).master)


def run_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Long form of the batch job's run summary."""
    return quality.run_summary(tables(spark, input_dir))


# --- exploration ------------------------------------------------------------------


def _delivered(spark: SparkSession, input_dir: str) -> DataFrame:
    return tables(spark, input_dir).delivered


def date_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Size and purchase-date range of delivered orders."""
    return explore.date_coverage(_delivered(spark, input_dir))


def describe_numeric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summary statistics of six order measures with exact quartiles."""
    return explore.describe_numeric(_delivered(spark, input_dir))


def describe_numeric_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summary statistics of six order measures with approximate quartiles."""
    return explore.describe_numeric_approx(_delivered(spark, input_dir))


def iqr_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Interquartile-range outliers of four order measures."""
    return explore.iqr_outliers(_delivered(spark, input_dir))


def monthly_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delivered orders per purchase month."""
    return explore.monthly_volume(_delivered(spark, input_dir))


def peak_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """The busiest purchase month."""
    return explore.peak_month(_delivered(spark, input_dir))


def order_value_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Histogram of capped order values."""
    return explore.order_value_histogram(stored_delivered(spark, input_dir, "order_value"))


def order_value_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Box-plot statistics of capped order values."""
    return explore.order_value_box_stats(stored_delivered(spark, input_dir, "order_value"))


def order_value_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Median, mean and large orders."""
    return explore.order_value_summary(_delivered(spark, input_dir))


def order_value_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate percentiles of order value."""
    return explore.order_value_quantiles_approx(_delivered(spark, input_dir))


def delivery_days_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate quantiles of delivery days."""
    return explore.delivery_days_quantiles_approx(_delivered(spark, input_dir))


def top_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """The fifteen highest-revenue categories."""
    return explore.top_categories(_delivered(spark, input_dir))


def top_states(spark: SparkSession, input_dir: str) -> DataFrame:
    """The twelve busiest customer states."""
    return explore.top_states(_delivered(spark, input_dir))


def state_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of delivered orders from one customer state (default 'SP')."""
    return explore.state_share(_delivered(spark, input_dir))


def delivery_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Histogram of capped delivery days."""
    return explore.delivery_histogram(_delivered(spark, input_dir))


def delivery_sla(spark: SparkSession, input_dir: str) -> DataFrame:
    """Late and fast deliveries."""
    return explore.delivery_sla(_delivered(spark, input_dir))


def review_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders per review score."""
    return explore.review_distribution(_delivered(spark, input_dir))


def review_by_top_states(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean score in the ten busiest states."""
    return explore.review_by_top_states(_delivered(spark, input_dir))


def review_histogram_by_lateness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score histograms of on-time and late orders."""
    return explore.review_histogram_by_lateness(_delivered(spark, input_dir))


def review_gap_by_lateness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean score of on-time versus late orders."""
    return explore.review_gap_by_lateness(_delivered(spark, input_dir))


def payment_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders and mean value per payment type."""
    return explore.payment_summary(_delivered(spark, input_dir))


def weekday_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders per purchase weekday."""
    return explore.weekday_volume(_delivered(spark, input_dir))


def weekend_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of weekend orders."""
    return explore.weekend_share(_delivered(spark, input_dir))


def worst_late_states(spark: SparkSession, input_dir: str) -> DataFrame:
    """States with the highest late-delivery rate."""
    return explore.worst_late_states(_delivered(spark, input_dir))


# --- statistics -----------------------------------------------------------------


def correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pairwise correlations of nine order measures."""
    return stats.correlation_matrix(_delivered(spark, input_dir))


def ranked_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlations with review score and delivery days, ranked."""
    return stats.ranked_correlations(_delivered(spark, input_dir))


def welch_t_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-sided Welch test of on-time versus late review scores."""
    return stats.welch_t_test(_delivered(spark, input_dir))


def cohens_d(spark: SparkSession, input_dir: str) -> DataFrame:
    """Effect size of the lateness score gap."""
    return stats.cohens_d(_delivered(spark, input_dir))


def anova_payment_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-way ANOVA of order value across payment types."""
    return stats.anova_oneway(_delivered(spark, input_dir))


def payment_value_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean, median and count of order value per payment type."""
    return stats.payment_value_stats(_delivered(spark, input_dir))


def kruskal_wallis_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Kruskal-Wallis test of review scores across the top categories."""
    return stats.kruskal_wallis(stored_delivered(spark, input_dir, "primary_product_category", "review_score"))


def category_review_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Median, mean and count of review score in the top categories."""
    return stats.category_review_stats(_delivered(spark, input_dir))


def ols_coefficients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delivery-days regression coefficients."""
    return stats.ols_coefficients(_delivered(spark, input_dir))


def ols_fit_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delivery-days regression goodness of fit."""
    return stats.ols_fit_stats(_delivered(spark, input_dir))


def ols_diagnostics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delivery-days regression residual diagnostics."""
    return stats.ols_diagnostics(_delivered(spark, input_dir))


# --- sellers, customers and money -----------------------------------------------------


def seller_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sales, punctual hand-over, delivery and satisfaction per seller."""
    t = tables(spark, input_dir)
    return sellers.seller_scorecard(t.item_fact, t.delivered)


def shipping_lanes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distance, freight and delivery between each seller state and customer state."""
    t = tables(spark, input_dir)
    return sellers.shipping_lanes(t.item_fact, t.delivered)


def customer_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customers scored by recency, frequency and revenue."""
    return customers.customer_segments(_delivered(spark, input_dir))


def customer_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Retention and revenue of the customers won in each month."""
    return customers.customer_cohorts(_delivered(spark, input_dir))


def category_sales_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Revenue forecast of each product category for the next three months."""
    return forecast.category_sales_forecast(stored_delivered(spark, input_dir, "primary_product_category", "order_purchase_month", "order_value"))


def late_delivery_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Probability that each recently handed-over order arrives late."""
    columns = dict.fromkeys(("order_id", *lateness.HAND_OVER, *lateness.OUTCOME))
    return lateness.late_delivery_risk(store(tables(spark, input_dir).master.select(*columns), "master"))


def delivery_promise(spark: SparkSession, input_dir: str) -> DataFrame:
    """Days within which each recent order can be promised to arrive, nine times in ten."""
    columns = ("order_id", *promise.AT_PURCHASE, *promise.OUTCOME)
    return promise.delivery_promise(store(tables(spark, input_dir).master.select(*columns), "master"))


def order_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Open and overdue orders at the end of each day, by the step they wait for."""
    return fulfilment.order_backlog(cleaning.clean_orders(source(spark, input_dir)))


def bought_together(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pairs of products in the same delivered order, and how much more often than by chance."""
    src = source(spark, input_dir)
    return baskets.bought_together(cleaning.clean_orders(src), src.loaded(ORDER_ITEMS))


def payment_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders whose payments and value do not agree."""
    t = tables(spark, input_dir)
    return rejects.payment_reconciliation(t.orders, t.items_rollup, t.payments_rollup)


def load_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the raw values that loading would lose to the quarantine table and return them."""
    return rejects.quarantine(spark, input_dir, job_dir(spark, "load_rejects", input_dir))


# --- jobs ---------------------------------------------------------------------------


def etl_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the batch job on ``input_dir`` into the shared job folder; one row per written table."""
    return jobs.etl_run(spark, input_dir, job_dir(spark, "etl_run", input_dir))


def kpi_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the dashboard export on ``input_dir`` into the shared job folder; one row per written table."""
    return jobs.kpi_export(spark, job_dir(spark, "kpi_export", input_dir), input_dir=input_dir)


def raw_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit figures of the raw tables, as one long table."""
    return jobs.raw_audit(source(spark, input_dir))


def join_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Grain and key-null checks of the order master, as one long table."""
    return jobs.join_validation(tables(spark, input_dir))


def eda_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exploratory figures of delivered orders, as one long table."""
    return jobs.eda_report(stored_delivered(spark, input_dir))


def stats_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Statistical tests over delivered orders, as one long table."""
    return jobs.stats_report(stored_delivered(spark, input_dir))


# --- streaming ------------------------------------------------------------------------


def kpi_monthly_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly KPIs maintained incrementally from the streamed fact tables under ``input_dir``."""
    return monthly_kpis.kpi_monthly_stream(spark, input_dir, job_dir(spark, "kpi_monthly_stream", input_dir))


def order_master_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """The order master maintained incrementally from the streamed tables under ``input_dir``."""
    return master_stream.order_master_stream(spark, input_dir, job_dir(spark, "order_master_stream", input_dir))
