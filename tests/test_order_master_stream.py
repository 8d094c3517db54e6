"""The streamed order master equals the batch one, whatever the order of arrival and across restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from orderlens import queries as Q
from orderlens.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, RAW_TABLES, REVIEWS
from orderlens.streaming.order_master import ARRIVING, OrderMasterStream, _TouchedOrders


def rows(df):
    rounded = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rounded, key=str)


def test_any_order_of_arrival_and_a_restart(spark, data_root, scratch_dir):
    raw, inp = f"{data_root}/sf0.001", f"{scratch_dir}/input"
    os.makedirs(inp)
    halves = {}
    for t in RAW_TABLES:
        if t not in ARRIVING:
            shutil.copyfile(f"{raw}/{t}.parquet", f"{inp}/{t}.parquet")
            continue
        table = pq.read_table(f"{raw}/{t}.parquet")
        os.makedirs(f"{inp}/{t}.parquet")
        halves[t] = (table.slice(0, table.num_rows // 2), table.slice(table.num_rows // 2))
    # First all items and half of the orders, of which half the customers are still missing.
    for t, half in ((ORDER_ITEMS, 0), (ORDER_ITEMS, 1), (ORDERS, 0), (CUSTOMERS, 1), (REVIEWS, 0)):
        pq.write_table(halves[t][half], f"{inp}/{t}.parquet/{half}.parquet")
    job = OrderMasterStream(spark, inp, f"{scratch_dir}/work", parts=4)
    job.run_available()
    assert rows(job.result()) == rows(Q.order_master(spark, inp).where("order_id IS NOT NULL"))
    for t in ARRIVING:
        for half in (0, 1):
            pq.write_table(halves[t][half], f"{inp}/{t}.parquet/{half + 2}.parquet")  # some rows come again
    restarted = OrderMasterStream(spark, inp, f"{scratch_dir}/work", parts=4)
    restarted.run_available()
    assert restarted.result().schema.names == job.schema.names
    assert rows(restarted.result()) == rows(Q.order_master(spark, raw))
    stored = [p for _, folders, _ in os.walk(f"{scratch_dir}/work/order_master") for p in folders if p.startswith("part=")]
    assert len(stored) <= 2 * 4  # the current copy, and what the stopped run left


def test_repeated_rows_are_found_without_another_shuffle(spark, data_root, scratch_dir):
    job = OrderMasterStream(spark, f"{data_root}/sf0.001", f"{scratch_dir}/work", parts=4)
    job._land(spark.read.parquet(f"{data_root}/sf0.001/order_payments.parquet"), "order_payments", "order_id")
    orders = spark.read.parquet(f"{data_root}/sf0.001/shop_orders.parquet").select("order_id").distinct()
    source = _TouchedOrders(spark, job.input_dir, stream=job, orders=orders)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = source.loaded("order_payments")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One for the payments and one for the ids of the orders.
    assert plan.count("Exchange hashpartitioning") == 2
