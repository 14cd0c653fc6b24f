"""Streams give the batch answer whatever the micro-batch sizes and restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from starmart.plans import staging
from starmart.sources import delta_files
from starmart.sources.tables import read_extract
from starmart.streaming import first_delivery, missing_dimensions, revenue
from starmart.testing import rows_equal


def same(a, b):
    ok, msg = rows_equal(a.toPandas(), b.toPandas())
    assert ok, msg


def land_by_day(spark, lines, folder, upto=None):
    """Write each delivery day's lines as its own landing folder (files arrive whole)."""
    days = [r[0] for r in lines.select(F.to_date("delivered_at").alias("d")).distinct().orderBy("d").collect()]
    for i, day in enumerate(days[:upto]):
        target = f"{folder}/day={i:03d}"
        lines.where(F.to_date("delivered_at") == F.lit(day)).coalesce(1).write.mode("ignore").parquet(target)
    return len(days)


def run_in_two_starts(spark, lines, start):
    """Land half of the days, run until caught up, land the rest, restart from the checkpoint."""
    source = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    days = land_by_day(spark, lines, source, upto=1)
    start(f"{source}/*").awaitTermination()
    land_by_day(spark, lines, source, upto=days)
    start(f"{source}/*").awaitTermination()


def test_daily_revenue_stream_equals_batch(spark, scratch, small):
    lines = delta_files.read_delta_lines(spark, small)
    result = tempfile.mkdtemp(prefix="rev-", dir=scratch) + "/out"
    checkpoint = tempfile.mkdtemp(prefix="ck-", dir=scratch)
    run_in_two_starts(spark, lines, lambda src: revenue.start_daily_revenue(spark, src, result, checkpoint, max_files_per_trigger=2))
    streamed = spark.read.parquet(result)
    batch = revenue.daily_revenue_state(lines)
    same(streamed, batch)
    assert streamed.agg(F.sum("late_lines")).first()[0] > 0


def test_first_delivery_stream_equals_batch(spark, scratch, small):
    lines = delta_files.read_delta_lines(spark, small)
    changes = tempfile.mkdtemp(prefix="first-", dir=scratch) + "/changes"
    checkpoint = tempfile.mkdtemp(prefix="ck-", dir=scratch)
    run_in_two_starts(spark, lines, lambda src: first_delivery.start_first_delivery(spark, src, changes, checkpoint, max_files_per_trigger=3))
    streamed = first_delivery.first_delivery_report(spark.read.parquet(changes))
    accepted = delta_files.accepted_lines(lines).where("sls_ord_num IS NOT NULL")
    per_file = accepted.groupBy("sls_ord_num", "file_name").agg(F.max("delivered_at").alias("d"), F.count(F.lit(1)).alias("n"))
    expected = per_file.groupBy("sls_ord_num").agg(
        F.min(F.struct("d", "file_name", "n")).alias("f"), (F.count(F.lit(1)) - 1).alias("later_files")
    ).select("sls_ord_num", F.col("f.file_name").alias("first_file"), F.col("f.d").alias("first_delivered"),
             F.col("f.n").alias("lines_in_first"), "later_files")
    same(streamed, expected)


def test_missing_dimension_stream_equals_batch(spark, scratch, small):
    lines = delta_files.read_delta_lines(spark, small)
    folder = tempfile.mkdtemp(prefix="miss-", dir=scratch)
    customers, products = f"{folder}/customers", f"{folder}/products"
    missing_dimensions.known_keys(
        staging.stage_customers(read_extract(spark, small, "crm_cust_info")),
        staging.stage_products(read_extract(spark, small, "crm_prd_info")),
        customers, products,
    )
    sink, checkpoint = f"{folder}/sink", f"{folder}/checkpoint"
    run_in_two_starts(
        spark, lines,
        lambda src: missing_dimensions.start_missing_dimensions(spark, src, customers, products, sink, checkpoint, max_files_per_trigger=1),
    )
    batch = missing_dimensions.missing_dimension_lines(lines, spark.read.parquet(customers), spark.read.parquet(products))
    same(spark.read.parquet(sink), batch)
