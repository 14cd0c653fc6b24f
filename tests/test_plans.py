"""Physical plans: no Python in the hot path, no nested-loop joins, pruned scans."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from starmart.plans import marts, reports, staging, warehouse
from starmart.plans.warehouse import Warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_is_jvm_only_and_equi_joined(spark, tiny):
    text = plan(marts.Star(spark, tiny).fact())
    for banned in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert banned not in text
    assert "HashJoin" in text or "SortMergeJoin" in text


def test_scan_reads_only_needed_columns(spark, tiny):
    text = plan(reports.customer_lifetime_value(staging.run_stage_sales(spark, tiny)))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "sls_prd_key" not in scan and "sls_cust_id" in scan


def test_reports_without_the_customer_key_do_not_read_it(spark, tiny):
    star = marts.Star.for_extracts(spark, tiny)
    text = plan(star.star(customer_attrs=["country"]).select("order_number", "country"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "customer_id" in line][0]
    assert "country" in scan and "customer_key" not in scan


def test_null_filter_reaches_the_scan(spark, tiny):
    text = plan(staging.run_stage_customers(spark, tiny))
    assert "PushedFilters: [IsNotNull(cst_id)]" in text


def test_month_filter_prunes_partitions(spark, scratch, tiny):
    wh = Warehouse(tempfile.mkdtemp(prefix="wh-", dir=scratch))
    warehouse.build_full_from_extracts(spark, wh, tiny)
    one_month = wh.read(spark, "gold", "fact_sales").where(F.col("order_month") == F.lit(dt.date(2020, 1, 1)))
    text = plan(one_month)
    assert "PartitionFilters: [isnotnull(order_month" in text
    assert "(order_month#" in text and "= 2020-01-01)" in text


def test_top1_per_customer_aggregates_before_shuffle(spark, tiny):
    text = plan(staging.run_stage_customers(spark, tiny))
    assert text.count("Aggregate") >= 2


def test_stored_dimensions_broadcast_and_sales_never_shuffle(spark, tiny):
    text = plan(marts.Star.for_extracts(spark, tiny).fact())
    assert text.count("BroadcastHashJoin") >= 2
    shuffles = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert not any("sls_" in line or "_fk" in line for line in shuffles), shuffles
