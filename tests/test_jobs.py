"""Laws of the warehouse jobs on the smallest tables.

Reruns change nothing, failures are logged and raised, CSV and Parquet
extracts load the same rows, applying delta files one at a time equals
applying them all at once, and a stopped and restarted stream ends with the
same fact as the batch job.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.plans import warehouse
from starmart.plans.checks import CHECKS, Layers
from starmart.plans.warehouse import Warehouse
from starmart.schemas import BRONZE_DDL, EXTRACTS
from starmart.sources import csv as csv_source
from starmart.sources import delta_files
from starmart.sources.tables import read_extract
from starmart.streaming import ingest
from starmart.testing import rows_equal


def new_warehouse(scratch: str) -> Warehouse:
    return Warehouse(tempfile.mkdtemp(prefix="wh-", dir=scratch))


def same(a, b):
    ok, msg = rows_equal(a.toPandas(), b.toPandas())
    assert ok, msg


def test_load_bronze_twice_is_stable(spark, scratch, tiny):
    wh = new_warehouse(scratch)
    reader = warehouse.parquet_extract_reader(spark, tiny)
    first = warehouse.load_bronze(spark, wh, reader).collect()
    snapshot = {t: wh.read(spark, "bronze", t).toPandas() for t in EXTRACTS}
    second = warehouse.load_bronze(spark, wh, reader).collect()
    assert first == second
    for t in EXTRACTS:
        ok, msg = rows_equal(wh.read(spark, "bronze", t).toPandas(), snapshot[t])
        assert ok, msg
    log = warehouse.load_log(spark, wh)
    assert log.where("table_name = '*'").count() == 2
    assert log.where("seconds IS NULL").count() == 0


def test_load_failure_is_logged_and_raised(spark, scratch, tiny):
    wh = new_warehouse(scratch)
    good = warehouse.parquet_extract_reader(spark, tiny)
    warehouse.load_bronze(spark, wh, good)
    before = wh.read(spark, "bronze", "crm_sales_details").count()

    def failing(table):
        if table == "crm_sales_details":
            raise OSError("extract missing")
        return good(table)

    with pytest.raises(OSError):
        warehouse.load_bronze(spark, wh, failing)
    last = warehouse.load_log(spark, wh).where("status = 'failed' AND table_name = 'crm_sales_details'")
    assert last.count() == 1
    assert wh.read(spark, "bronze", "crm_sales_details").count() == before


def test_csv_extracts_load_like_parquet(spark, scratch, tiny):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    paths = {}
    for t in EXTRACTS:
        paths[t] = f"{folder}/{t}"
        csv_source.write_csv_extract(read_extract(spark, tiny, t), paths[t])
    wh_csv, wh_pq = new_warehouse(scratch), new_warehouse(scratch)
    warehouse.load_bronze(spark, wh_csv, warehouse.csv_extract_reader(spark, paths, wh_csv.scratch))
    warehouse.load_bronze(spark, wh_pq, warehouse.parquet_extract_reader(spark, tiny))
    for t in ("crm_cust_info", "erp_px_cat_g1v2", "crm_sales_details"):
        csv_rows = wh_csv.read(spark, "bronze", t)
        pq_rows = wh_pq.read(spark, "bronze", t)
        # Empty strings and NULLs are the same in a CSV extract.
        norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if dict(pq_rows.dtypes)[c] == "string" else F.col(c) for c in pq_rows.columns]
        same(csv_rows.select(*norm), pq_rows.select(*norm))


def test_csv_bad_lines_fail_the_load(spark, scratch):
    path = tempfile.mkdtemp(prefix="badcsv-", dir=scratch) + "/cat.csv"
    with open(path, "w") as fh:
        fh.write("ID,CAT,SUBCAT,MAINTENANCE\nAB_CD,c,s,Yes\nAB_CE,c,s,Yes,extra\n")
    ddl = BRONZE_DDL["erp_px_cat_g1v2"]
    with pytest.raises(ValueError):
        csv_source.csv_bulk_load(spark, path, ddl, f"{path}-parsed-1", max_errors=0)
    # A line with an extra field and one with too few are both bad.
    with open(path, "a") as fh:
        fh.write("AB_CF,c\n")
    with pytest.raises(ValueError):
        csv_source.csv_bulk_load(spark, path, ddl, f"{path}-parsed-2", max_errors=1)
    assert csv_source.csv_bulk_load(spark, path, ddl, f"{path}-parsed-3", max_errors=2).count() == 1


def full_build(spark, scratch, tiny) -> Warehouse:
    wh = new_warehouse(scratch)
    warehouse.build_full_from_extracts(spark, wh, tiny)
    return wh


def test_full_build_rerun_changes_nothing(spark, scratch, tiny):
    wh = full_build(spark, scratch, tiny)
    first = wh.fact(spark).toPandas()
    warehouse.build_full_from_extracts(spark, wh, tiny)
    ok, msg = rows_equal(wh.fact(spark).toPandas(), first)
    assert ok, msg


def test_files_one_at_a_time_equal_all_at_once(spark, scratch, tiny):
    lines = delta_files.read_delta_lines(spark, tiny)
    files = [r[0] for r in lines.select("file_name", "delivered_at").distinct().orderBy("delivered_at", "file_name").collect()]
    together = full_build(spark, scratch, tiny)
    warehouse.apply_delta_files(spark, together, lines)
    one_by_one = full_build(spark, scratch, tiny)
    for f in files:
        warehouse.apply_delta_files(spark, one_by_one, lines.where(F.col("file_name") == f))
    same(one_by_one.fact(spark), together.fact(spark))
    assert warehouse.apply_delta_files(spark, together, lines) == []
    assert applied_once(spark, together)


def applied_once(spark, wh) -> bool:
    applied = warehouse.applied_files(spark, wh)
    return applied.count() == applied.select("file_name").distinct().count()


def test_replay_report_equals_day_by_day_application(spark, scratch, tiny):
    lines = delta_files.read_delta_lines(spark, tiny)
    looped = full_build(spark, scratch, tiny)
    by_loop = warehouse.replay_by_applying(spark, looped, lines)
    one_pass = full_build(spark, scratch, tiny)
    report = warehouse.replay_deltas_daily(spark, one_pass, lines)
    same(report, by_loop)
    same(one_pass.fact(spark), looped.fact(spark))
    batch = full_build(spark, scratch, tiny)
    warehouse.apply_delta_files(spark, batch, lines)
    same(looped.fact(spark), batch.fact(spark))
    last = report.orderBy(F.col("delivery_day").desc()).first()
    assert last.fact_rows == batch.fact(spark).count()


def test_stream_with_restarts_equals_batch(spark, scratch, tiny):
    lines = delta_files.read_delta_lines(spark, tiny)
    days = [r[0] for r in lines.select(F.to_date("delivered_at").alias("d")).distinct().orderBy("d").collect()]
    source = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    streamed = full_build(spark, scratch, tiny)
    checkpoint = f"{streamed.root}/checkpoints/ingest"
    half = max(1, len(days) // 2)
    for i, day in enumerate(days):
        lines.where(F.to_date("delivered_at") == F.lit(day)).coalesce(1).write.parquet(f"{source}/day={i:03d}")
        if i + 1 in (half, len(days)):
            ingest.start_fact_ingest(spark, streamed, f"{source}/*", checkpoint, max_files_per_trigger=1).awaitTermination()
    batch = full_build(spark, scratch, tiny)
    warehouse.apply_delta_files(spark, batch, lines)
    same(streamed.fact(spark), batch.fact(spark))
    assert applied_once(spark, streamed)


def test_quality_suite_reports_every_check(spark, scratch, tiny):
    wh = new_warehouse(scratch)
    warehouse.load_bronze(spark, wh, warehouse.parquet_extract_reader(spark, tiny))
    warehouse.load_silver(spark, wh)
    warehouse.build_warehouse_full(spark, wh, {t: warehouse.silver_reader(spark, wh)(t) for t in EXTRACTS})
    out = f"{wh.root}/violations"
    report = {r.check_name: r for r in warehouse.run_quality_suite(spark, warehouse.stored_layers(spark, wh), out).collect()}
    assert len(report) == 14
    assert all(r.failures is not None for r in report.values())
    assert report["check_customer_id_primary_key"].failures > 0
    assert report["check_declared_relationships"].passed
    assert os.path.isdir(f"{out}/check_star_connectivity")
    # Row checks read only the faulty rows found before, and count the same as over the whole tables.
    layers = warehouse.stored_layers(spark, wh)
    for name in ("check_untrimmed_values", "check_sales_date_order", "check_sales_consistency", "check_birthdate_range"):
        assert report[name].failures == CHECKS[name][0](layers).count()


def test_quality_suite_keeps_the_error_of_a_failed_check(spark, scratch, tiny):
    layers = Layers.from_extracts(spark, tiny)
    layers.gold["dim_customers"] = layers.gold["dim_customers"].drop("customer_key")
    out = f"{new_warehouse(scratch).root}/violations"
    report = {r.check_name: r.failures for r in warehouse.run_quality_suite(spark, layers, out).collect()}
    assert report["check_star_connectivity"] is None and report["check_sales_date_order"] > 0
    errors = {r.check_name: r.error for r in spark.read.parquet(f"{out}/suite_log").collect()}
    assert "customer_key" in errors["check_star_connectivity"] and errors["check_sales_date_order"] is None


def test_fact_files_are_ordered_by_customer_then_product(spark, scratch, tiny):
    import glob

    import pyarrow.parquet as pq

    wh = full_build(spark, scratch, tiny)
    fact_path = wh.path("gold", "fact_sales")
    files = glob.glob(f"{fact_path}/order_month=*/*.parquet")
    assert files
    for path in files:
        table = pq.ParquetFile(path).read(columns=["customer_key", "product_key"]).to_pylist()
        keys = [(r["customer_key"], r["product_key"]) for r in table]
        assert keys == sorted(keys), path


def test_layer_tables_register_stored_folders(spark, scratch, tiny):
    wh = new_warehouse(scratch)
    warehouse.load_bronze(spark, wh, warehouse.parquet_extract_reader(spark, tiny))
    warehouse.load_silver(spark, wh)
    warehouse.build_warehouse(spark, wh, {t: warehouse.silver_reader(spark, wh)(t) for t in EXTRACTS})
    warehouse.create_layer_tables(spark, wh, replace=True)
    assert spark.table("gold.fact_sales").count() == wh.fact(spark).count()
    assert spark.table("silver.crm_cust_info").count() == wh.read(spark, "silver", "crm_cust_info").count()
    one_month = spark.sql("SELECT count(*) FROM gold.fact_sales WHERE order_month = DATE'2020-01-01'").first()[0]
    assert one_month == wh.read(spark, "gold", "fact_sales").where("order_month = DATE'2020-01-01'").count()
    view = warehouse.materialize_view(spark.table("gold.dim_products"), "current_products")
    assert spark.table("current_products").count() == view.count()
