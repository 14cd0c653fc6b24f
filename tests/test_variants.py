"""The older procedural rule set against the current one, on hand-built extracts."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.plans import staging
from starmart.plans.clock import EXTRACT_CLOCK

CUST = [(1, "CU1", "a", "b", "S", "MALE", dt.date(2020, 1, 1))]
# A made-up product whose second version moved to another category.
PRD = [
    (1, "AB-CD-P1", "x", 1, "R", dt.datetime(2020, 1, 1, 10, 0), None),
    (2, "AB-CE-P1", "y", 2, "R", dt.datetime(2021, 1, 1), None),
]
SALES = [("S1", "P1", 1, 20200101, 20200102, 20200103, 5, 1, 5)]
DDL = {
    "crm_cust_info": "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date",
    "crm_prd_info": "prd_id bigint, prd_key string, prd_nm string, prd_cost bigint, prd_line string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}


def reader(spark, sales=SALES):
    rows = {"crm_cust_info": CUST, "crm_prd_info": PRD, "crm_sales_details": sales,
            "erp_cust_az12": [], "erp_loc_a101": [], "erp_px_cat_g1v2": []}
    return lambda t: spark.createDataFrame(rows[t], DDL[t])


def test_gender_codes(spark):
    current = staging.silver_models(reader(spark), EXTRACT_CLOCK, "declarative")["crm_cust_info"].first()
    older = staging.silver_models(reader(spark), EXTRACT_CLOCK, "procedural")["crm_cust_info"].first()
    assert (current.cst_gndr, older.cst_gndr) == ("Male", "n/a")


def test_product_history(spark):
    current = staging.silver_models(reader(spark), EXTRACT_CLOCK, "declarative")["crm_prd_info"]
    older = staging.silver_models(reader(spark), EXTRACT_CLOCK, "procedural")["crm_prd_info"]
    assert {r.prd_id: r.prd_end_dt for r in current.collect()} == {1: dt.date(2020, 12, 31), 2: None}
    assert {r.prd_id: r.prd_end_dt for r in older.collect()} == {1: None, 2: None}
    assert {r.prd_id: r.cat_id for r in older.collect()} == {1: "AB_CD", 2: "AB_CE"}


def test_strict_dates_and_stamps(spark):
    older = staging.silver_models(reader(spark), EXTRACT_CLOCK, "procedural")
    assert all("dwh_create_date" in m.columns for m in older.values())
    assert "dwh_create_date" not in staging.silver_models(reader(spark), EXTRACT_CLOCK)["crm_cust_info"].columns
    bad = [("S1", "P1", 1, 20230230, None, None, 5, 1, 5)]
    with pytest.raises(Exception):
        staging.silver_models(reader(spark, bad), EXTRACT_CLOCK, "procedural")["crm_sales_details"].collect()
    assert staging.silver_models(reader(spark, bad), EXTRACT_CLOCK)["crm_sales_details"].first().sls_order_dt is None
