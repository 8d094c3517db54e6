"""Order-master semantics on small hand-built raw tables: fan-out, empty rollups, lateness."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlens import queries as Q
from orderlens.plans.master import aggregate_order_items
from orderlens.sources.schemas import PRODUCT_MEASURES, RAW_SCHEMAS


def _write(folder, table, rows):
    schema = RAW_SCHEMAS[table]
    arrays = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
    types = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
    pa_schema = pa.schema([(f.name, types[f.dataType.simpleString()]) for f in schema.fields])
    pq.write_table(pa.table(arrays, schema=pa_schema), f"{folder}/{table}.parquet")


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tiny"))
    # Made-up marketplace rows for the test. Orders: o1 delivered on the promised day, o2 one second late,
    # o3 delivered without items or payments, o4 canceled.
    _write(folder, "shop_orders", [
        {"order_id": "o1", "customer_id": "c1", "order_status": "delivered", "order_purchase_timestamp": "2024-01-01 10:00:00",
         "order_approved_at": "2024-01-01 11:00:00", "order_delivered_carrier_date": "2024-01-02 10:00:00",
         "order_delivered_customer_date": "2024-01-10 00:00:00", "order_estimated_delivery_date": "2024-01-10 00:00:00"},
        {"order_id": "o2", "customer_id": "c2", "order_status": "delivered ", "order_purchase_timestamp": "2024-01-02 10:00:00",
         "order_approved_at": "2024-01-02 11:00:00", "order_delivered_carrier_date": "2024-01-03 10:00:00",
         "order_delivered_customer_date": "2024-01-10 00:00:01", "order_estimated_delivery_date": "2024-01-10 00:00:00"},
        {"order_id": "o3", "customer_id": "c3", "order_status": "delivered", "order_purchase_timestamp": "2024-02-01 10:00:00",
         "order_estimated_delivery_date": "2024-02-10 00:00:00"},
        {"order_id": "o4", "customer_id": "c1", "order_status": "canceled", "order_purchase_timestamp": "2024-02-03 10:00:00",
         "order_estimated_delivery_date": "2024-02-10 00:00:00"},
    ])
    _write(folder, "shop_customers", [
        {"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": 10, "customer_city": "x", "customer_state": "AA"},
        {"customer_id": "c2", "customer_unique_id": "u2", "customer_zip_code_prefix": 11, "customer_city": None, "customer_state": None},
        {"customer_id": "c3", "customer_unique_id": "u3", "customer_zip_code_prefix": 99, "customer_city": "y", "customer_state": "BB"},
        {"customer_id": "c3", "customer_unique_id": "u3", "customer_zip_code_prefix": 99, "customer_city": "Y", "customer_state": "BB"},
    ])
    _write(folder, "geo_points", [
        {"geolocation_zip_code_prefix": 11, "geolocation_lat": 1.0, "geolocation_lng": 2.0, "geolocation_city": "z", "geolocation_state": "CC"},
        {"geolocation_zip_code_prefix": 11, "geolocation_lat": 3.0, "geolocation_lng": 4.0, "geolocation_city": "z", "geolocation_state": "CC"},
    ])
    _write(folder, "order_items", [
        {"order_id": "o1", "order_item_id": 1, "product_id": "p1", "seller_id": "s1", "shipping_limit_date": "2024-01-02 00:00:00", "price": 10.0, "freight_value": 1.0},
        {"order_id": "o1", "order_item_id": 2, "product_id": "p1", "seller_id": "s1", "shipping_limit_date": "2024-01-02 00:00:00", "price": 20.0, "freight_value": 1.0},
        {"order_id": "o2", "order_item_id": 1, "product_id": "p2", "seller_id": "s1", "shipping_limit_date": "2024-01-03 00:00:00", "price": None, "freight_value": 2.0},
    ])
    _write(folder, "order_payments", [
        {"order_id": "o1", "payment_sequential": 1, "payment_type": "voucher", "payment_installments": 1, "payment_value": 12.0},
        {"order_id": "o1", "payment_sequential": 2, "payment_type": "credit_card", "payment_installments": 3, "payment_value": 20.0},
    ])
    _write(folder, "order_reviews", [
        {"review_id": "r1", "order_id": "o1", "review_score": 5, "review_creation_date": "2024-01-11 00:00:00", "review_answer_timestamp": "2024-01-12 00:00:00"},
        {"review_id": "r2", "order_id": "o1", "review_score": 2, "review_creation_date": "2024-01-12 00:00:00", "review_answer_timestamp": "2024-01-13 00:00:00"},
    ])
    measures = {m: 1.0 for m in PRODUCT_MEASURES}
    _write(folder, "products", [{"product_id": "p1", "product_category_name": "casa", **measures},
                                {"product_id": "p2", "product_category_name": None, **measures}])
    _write(folder, "sellers", [{"seller_id": "s1", "seller_zip_code_prefix": 11, "seller_city": None, "seller_state": None}])
    _write(folder, "category_names", [{"product_category_name": "casa", "product_category_name_english": "home"}])
    return folder


def test_master_rows_and_rollups(spark, tiny):
    rows = Q.order_master(spark, tiny).collect()
    assert len(rows) == 5  # o3's customer has two rows after the load rule: the order repeats
    by_id = {}
    for r in rows:
        by_id.setdefault(r.order_id, []).append(r)
    o1, o2, o3 = by_id["o1"][0], by_id["o2"][0], by_id["o3"]
    assert (o1.item_count, o1.unique_products, o1.total_price, o1.order_value) == (2, 1, 30.0, 32.0)
    assert (o1.payment_records, o1.payment_type_primary, o1.payment_types_count) == (2, "credit_card", 2)
    assert (o1.review_score, o1.review_label, o1.is_late_delivery) == (3.5, "good", 0)
    assert (o2.total_price, o2.avg_item_price, o2.is_late_delivery, o2.is_delivered) == (0.0, None, 1, 1)
    assert (o2.customer_city, o2.customer_state, o2.geolocation_lat) == ("z", "CC", 2.0)
    assert (o2.primary_seller_state, o2.primary_product_category) == ("CC", "unknown")
    assert len(o3) == 2 and all(r.total_price is None and r.order_value == 0.0 and r.review_score == 0.0 for r in o3)
    assert all(r.delivery_days is None and r.is_late_delivery == 0 for r in o3)
    assert o1.purchase_weekday == "Monday" and o1.order_purchase_quarter == "2024Q1"


def test_grain_check_reports_fanout(spark, tiny):
    row = Q.master_grain_check(spark, tiny).first()
    assert tuple(row) == (5, 4, 1)


def test_kpi_monthly_counts_repeats(spark, tiny):
    rows = {r.month: r for r in Q.kpi_monthly(spark, tiny).collect()}
    assert rows["2024-01"].order_count == 2 and rows["2024-01"].late_delivery_rate == 0.5
    assert rows["2024-02"].order_count == 2 and rows["2024-02"].avg_delivery_days is None


def test_different_ids_are_counted_in_one_shuffle(spark):
    items = [("a", 1, "p", "s"), ("a", 2, "p", "t"), ("a", 3, "q", None), ("a", 4, None, "s"), ("b", 1, None, None), (None, 1, "p", "s")]
    columns = "order_id string, order_item_id long, product_id string, seller_id string"
    fact = spark.createDataFrame(items, columns).selectExpr(
        "*", "1.0D AS price", "1.0D AS freight_value", "'c' AS product_category_name_clean", "'x' AS seller_state", "0 AS product_has_missing_metadata"
    )
    rollup = aggregate_order_items(fact)
    assert sorted((r.order_id, r.item_count, r.unique_products, r.unique_sellers) for r in rollup.collect()) == [("a", 4, 2, 2), ("b", 1, 0, 0)]
    assert rollup._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2  # the first and the final plan
