"""Properties of the models: layout independence, non-overlapping versions, row counts, incremental = full."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from starmart.functions.keys import join_key
from starmart.plans import marts, staging
from starmart.plans.clock import EXTRACT_CLOCK
from starmart.plans.warehouse import Warehouse
from starmart.sources.tables import read_extract
from starmart.testing import rows_equal


def same(a, b):
    ok, msg = rows_equal(a.toPandas(), b.toPandas())
    assert ok, msg


def test_results_do_not_depend_on_partitioning(spark, small):
    raw = read_extract(spark, small, "crm_cust_info")
    same(staging.stage_customers(raw.repartition(13)), staging.stage_customers(raw.coalesce(1)))
    prd = read_extract(spark, small, "crm_prd_info")
    same(staging.stage_products(prd.repartition(5)), staging.stage_products(prd))
    star = marts.Star(spark, small)
    before = star.fact()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        same(marts.Star(spark, small).fact(), before)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_versions_of_a_product_never_overlap(spark, small):
    products = staging.stage_products(read_extract(spark, small, "crm_prd_info")).withColumn("_k", join_key("prd_key"))
    a, b = products.alias("a"), products.alias("b")
    overlaps = a.join(
        b,
        (F.col("a._k") == F.col("b._k"))
        & (F.col("a.prd_start_dt") < F.col("b.prd_start_dt"))
        & (F.coalesce(F.col("a.prd_end_dt"), F.lit("9999-12-31").cast("date")) >= F.col("b.prd_start_dt")),
    )
    assert overlaps.count() == 0


def test_fact_rows_equal_sales_rows_when_keys_match_once(spark):
    # Made-up extracts in which every customer id and product version matches at most once.
    customers = spark.createDataFrame(
        [(1, "CU1", "a", "b", "S", "F", dt.date(2020, 1, 1)), (2, "CU2", "c", "d", "M", "M", dt.date(2020, 1, 1))],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date",
    )
    products = spark.createDataFrame(
        [(1, "AB-CD-P1", "x", 3, "R", dt.datetime(2020, 1, 1), None), (2, "AB-CD-P1", "x", 4, "R", dt.datetime(2021, 1, 1), None)],
        "prd_id bigint, prd_key string, prd_nm string, prd_cost bigint, prd_line string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    )
    sales = spark.createDataFrame(
        [("S1", "P1", 1, 20200601, None, None, 5, 1, 5), ("S1", "P1", 1, 20200601, None, None, 5, 1, 5),
         ("S2", "P1", 2, 20210601, None, None, 6, 1, 6), ("S3", "P9", 9, None, None, None, 1, 1, 1)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    )
    empty_erp = spark.createDataFrame([], "cid string, bdate date, gen string")
    empty_loc = spark.createDataFrame([], "cid string, cntry string")
    cats = spark.createDataFrame([("AB_CD", "c", "s", "Yes")], "id string, cat string, subcat string, maintenance string")
    staged_sales = staging.stage_sales(sales, EXTRACT_CLOCK.run_ts)
    fact = marts.fact_sales(
        staged_sales,
        marts.dim_product_rows(staging.stage_products(products), cats),
        marts.dim_customer_rows(staging.stage_customers(customers), staging.stage_demographics(empty_erp, "2025-01-01"), staging.stage_locations(empty_loc)),
    )
    assert fact.count() == staged_sales.count() == 4
