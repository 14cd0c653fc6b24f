"""Faulty records and price effects on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.plans import reports
from starmart.plans.checks import Layers, faulty_records_worklist, faulty_rows
from starmart.plans.clock import EXTRACT_CLOCK
from starmart.schemas import SILVER_DDL


def silver(spark):
    """Silver tables with the named values and NULL or a harmless value elsewhere."""
    day = dt.date(2024, 1, 5)
    sale = {"sls_ord_num": "SO1", "sls_order_dt": day, "sls_ship_dt": day, "sls_due_dt": day, "sls_sales": 6, "sls_quantity": 2, "sls_price": 3}
    rows = {
        "crm_cust_info": [{"cst_id": 1, "cst_key": "CU1"}, {"cst_id": 2, "cst_key": " CU2"}, {"cst_id": None, "cst_key": None}],
        "crm_prd_info": [{"prd_id": 7, "prd_key": "P", "prd_nm": "Bike ", "prd_cost": -1}],
        "crm_sales_details": [sale, sale | {"sls_ship_dt": dt.date(2024, 1, 4), "sls_sales": None}, sale | {"sls_price": 4}, sale | {"sls_price": 5}],
        "erp_cust_az12": [{"cid": "CU1", "bdate": dt.date(1900, 1, 1)}, {"cid": "CU2", "bdate": None}],
        "erp_loc_a101": [{"cid": None}], "erp_px_cat_g1v2": [{"id": "AC_BR", "cat": "Bikes", "subcat": " Road", "maintenance": None}],
    }
    def table(name):
        fields = [f.split()[0] for f in SILVER_DDL[name].split(", ")]
        return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows[name]], SILVER_DDL[name])
    return {name: table(name) for name in rows}


def test_each_faulty_record_lists_all_its_checks(spark):
    got = {tuple(map(str, r)) for r in faulty_records_worklist(Layers({}, silver(spark), {}, EXTRACT_CLOCK)).collect()}
    want = [
        ("crm_cust_info", "2", ["check_untrimmed_values"], 1), ("crm_cust_info", None, ["check_declared_not_null"], 1),
        ("crm_prd_info", "7", ["check_product_cost", "check_untrimmed_values"], 1),
        ("crm_sales_details", "SO1", ["check_declared_not_null", "check_sales_consistency", "check_sales_date_order"], 1),
        ("crm_sales_details", "SO1", ["check_sales_consistency"], 2), ("erp_cust_az12", "CU1", ["check_birthdate_range"], 1),
        ("erp_loc_a101", None, ["check_declared_not_null"], 1), ("erp_px_cat_g1v2", "AC_BR", ["check_untrimmed_values"], 1),
    ]
    assert got == {tuple(map(str, r)) for r in want}


def test_all_row_checks_of_a_table_share_one_scan(spark, tiny):
    plan = faulty_rows(Layers.from_extracts(spark, tiny))["crm_sales_details"]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1
    failed = quality.with_failed_checks(spark.range(3), {"b": F.col("id") > 0, "a": F.col("id") > 1}).collect()
    assert [r.failed_checks for r in failed] == [[], ["b"], ["a", "b"]]


def test_price_and_volume_effects(spark):
    rows = [("p1 ", 2021, 2, 20), ("P1", 2022, 3, 45), ("P1", 2024, 1, 9), ("P2", 2022, 5, 50), ("P3", 2022, 0, 7), (None, 2030, 1, 1)]
    sales = spark.createDataFrame([(p, dt.date(y, 3, 1), q, s) for p, y, q, s in rows], "sls_prd_key string, sls_order_dt date, sls_quantity int, sls_sales int")
    got = {(r.product_number, r.order_year): tuple(r)[2:] for r in reports.price_and_volume_effects(sales).collect()}
    assert got == {
        ("P1", 2022): (2, 20, 3, 45, 30.0), ("P1", 2023): (3, 45, 0, 0, 0.0), ("P1", 2024): (0, 0, 1, 9, None),
        ("P2", 2022): (0, 0, 5, 50, None), ("P2", 2023): (5, 50, 0, 0, 0.0),
        ("P3", 2022): (0, 0, 0, 7, None), ("P3", 2023): (0, 7, 0, 0, None),
    }
