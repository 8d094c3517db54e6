"""The batch job, the run commit log and the streaming monthly KPIs."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from orderlens import queries as Q
from orderlens.plans import jobs
from orderlens.sources import sinks
from orderlens.sources.load import RawSource, StoredSource
from orderlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from orderlens.streaming.monthly_kpis import STREAMED_TABLES, MonthlyKpiStream


def test_etl_run_writes_committed_outputs(spark, data_root, scratch_dir):
    raw = f"{data_root}/sf0.001"
    out = f"{scratch_dir}/etl"
    written = {r.output: (r.rows, r.columns) for r in jobs.etl_run(spark, raw, out).collect()}
    assert [written[n][1] for n, _ in jobs.ETL_OUTPUTS] == [50, 50, 26, 9, 8, 13, 5]
    master = sinks.read_latest(spark, out, "orders_master")
    assert master.count() == written["orders_master"][0]
    expected = Q.order_master(spark, raw)
    assert [(f.name, f.dataType) for f in master.schema] == [(f.name, f.dataType) for f in expected.schema]
    assert master.exceptAll(expected).count() == 0 and expected.exceptAll(master).count() == 0
    # A second run replaces the first for readers, and each run's folder holds one plain copy.
    jobs.etl_run(spark, raw, out).collect()
    latest = sinks.latest_run(spark, out, "orders_master")
    plain = spark.read.parquet(sinks.run_path(out, latest, "orders_master"))
    assert (plain.count(), len(plain.columns)) == written["orders_master"]
    docs = spark.read.json(sinks.run_path(out, latest, jobs.SUMMARY_NAME)).collect()
    assert [d.processed_outputs["orders_master"]["rows"] for d in docs] == [written["orders_master"][0]]


def test_uncommitted_run_is_invisible(spark, scratch_dir):
    base = f"{scratch_dir}/runs"
    sinks.write_run(spark.createDataFrame([(1,), (2,)], "x long"), base, "run-1", "t")
    sinks.commit_run(spark, base, "run-1", ["t"])
    # A later run that stopped before its commit: its rows must not show.
    sinks.write_run(spark.createDataFrame([(9,)], "x long"), base, "run-2", "t")
    assert sorted(r.x for r in sinks.read_latest(spark, base, "t").collect()) == [1, 2]
    sinks.commit_run(spark, base, "run-2", ["t"])
    assert [r.x for r in sinks.read_latest(spark, base, "t").collect()] == [9]


def test_queries_read_files_that_arrive_later(spark, data_root, scratch_dir):
    payments = pq.read_table(f"{data_root}/sf0.001/order_payments.parquet")
    os.makedirs(f"{scratch_dir}/order_payments.parquet")
    for t in RAW_TABLES:
        if t != "order_payments":
            _copy_table(f"{data_root}/sf0.001", scratch_dir, t)
    half = payments.num_rows // 2
    pq.write_table(payments.slice(0, half), f"{scratch_dir}/order_payments.parquet/1.parquet")
    before = Q.payments_rollup(spark, scratch_dir).count()
    pq.write_table(payments.slice(half), f"{scratch_dir}/order_payments.parquet/2.parquet")
    assert before < Q.payments_rollup(spark, scratch_dir).count() == Q.payments_rollup(spark, f"{data_root}/sf0.001").count()


def _copy_table(src_dir, dst_dir, table):
    shutil.copyfile(f"{src_dir}/{table}.parquet", f"{dst_dir}/{table}.parquet")


def test_stream_matches_batch_with_late_rows_and_restart(spark, data_root, scratch_dir):
    raw = f"{data_root}/sf0.001"
    inp = f"{scratch_dir}/input"
    os.makedirs(inp)
    for t in RAW_TABLES:
        if t not in STREAMED_TABLES:
            _copy_table(raw, inp, t)
    halves = {}
    for t in STREAMED_TABLES:
        table = pq.read_table(f"{raw}/{t}.parquet")
        os.makedirs(f"{inp}/{t}.parquet")
        n = table.num_rows // 2
        halves[t] = (table.slice(0, n), table.slice(n))
    # First arrivals: the first half of every table, plus the second half of the
    # items, whose orders arrive only later.
    for t in STREAMED_TABLES:
        pq.write_table(halves[t][0], f"{inp}/{t}.parquet/part-1.parquet")
    pq.write_table(halves["order_items"][1], f"{inp}/order_items.parquet/part-2.parquet")
    job = MonthlyKpiStream(spark, inp, f"{scratch_dir}/work")
    job.run_available()
    # Later arrivals, then a restart from the saved progress (a fresh job object).
    for t in STREAMED_TABLES:
        if t != "order_items":
            pq.write_table(halves[t][1], f"{inp}/{t}.parquet/part-2.parquet")
    # One exactly repeated file of reviews: its rows must count once.
    pq.write_table(halves["order_reviews"][1], f"{inp}/order_reviews.parquet/part-3.parquet")
    restarted = MonthlyKpiStream(spark, inp, f"{scratch_dir}/work")
    restarted.run_available()
    got = restarted.result().collect()
    expected = Q.kpi_monthly(spark, raw).collect()
    assert got == expected


def test_a_first_run_computes_the_months_once(spark, data_root, scratch_dir):
    job = MonthlyKpiStream(spark, f"{data_root}/sf0.001", f"{scratch_dir}/work")
    job.run_available()
    assert spark.read.parquet(job.output_path).select("version").distinct().count() == 1
    assert job.result().collect() == Q.kpi_monthly(spark, f"{data_root}/sf0.001").collect()


def test_no_orders_yet_give_no_months(spark, data_root, scratch_dir):
    for t in RAW_TABLES:
        if t != "shop_orders":
            _copy_table(f"{data_root}/sf0.001", scratch_dir, t)
    os.makedirs(f"{scratch_dir}/shop_orders.parquet")
    job = MonthlyKpiStream(spark, scratch_dir, f"{scratch_dir}/work")
    job.run_available()
    assert job.result().collect() == []


def test_batch_job_compares_the_rows_of_a_table_once(spark, data_root, scratch_dir, monkeypatch):
    loads = []
    plain = StoredSource.__mro__[1].loaded
    monkeypatch.setattr(StoredSource.__mro__[1], "loaded", lambda self, table: loads.append(table) or plain(self, table))
    jobs.etl_run(spark, f"{data_root}/sf0.001", f"{scratch_dir}/etl")
    assert sorted(loads) == sorted(RAW_TABLES)


@pytest.mark.parametrize("few", [0, 5, 100])
def test_a_stored_source_drops_exact_repeats_only(spark, scratch_dir, few):
    zero, minus = (1, 0.0, 2.0, "a", None), (1, -0.0, 2.0, "a", None)
    rows = [zero, minus, (1, 0.0, 2.0, None, "a"), (None,) * 5, (None,) * 5, (2, float("nan"), 1.0, " b", "X"), (2, float("nan"), 1.0, " b", "X"), (2, 1.0, 1.0, "b", "X")]
    spark.createDataFrame(rows, RAW_SCHEMAS["geo_points"]).write.parquet(f"{scratch_dir}/geo_points.parquet")
    got = StoredSource(spark, scratch_dir, few=few).loaded("geo_points")
    expected = RawSource(spark, scratch_dir).loaded("geo_points")
    assert got.count() == 5 and got.schema == expected.schema
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_rows_that_repeat_nothing_are_not_copied(spark, scratch_dir):
    rows = [(f"order {i % 99}", *["x"] * 7) for i in range(100)]
    spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"]).write.parquet(f"{scratch_dir}/shop_orders.parquet")
    loaded = StoredSource(spark, scratch_dir, few=10).loaded("shop_orders")
    # The list of repeated hashes is no copy of rows.
    copied = [f for f in loaded.inputFiles() if not f.startswith(f"file://{scratch_dir}/") and "/repeated-" not in f]
    assert loaded.count() == 99 and spark.read.parquet(*copied).count() == 1
