"""Declared schemas of the bronze extracts and of the silver and gold tables.

Readers always apply these schemas; nothing is inferred. Every column is
nullable because the source systems enforce no constraints.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

BRONZE_DDL = {
    "crm_cust_info": (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    "crm_prd_info": (
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost BIGINT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
    ),
    "crm_sales_details": (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING",
    "erp_loc_a101": "cid STRING, cntry STRING",
    "erp_px_cat_g1v2": "id STRING, cat STRING, subcat STRING, maintenance STRING",
}

# The raw lines of the daily sales delta files.
DELTA_LINES_DDL = "file_name STRING, line_no INT, line STRING, delivered_at TIMESTAMP_NTZ"

# The source's feed of inserted, updated and deleted order lines.
LINE_CHANGES_DDL = (
    "change_seq BIGINT, changed_at TIMESTAMP_NTZ, op STRING, sls_ord_num STRING, sls_line_no INT, "
    "sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, sls_ship_dt INT, sls_due_dt INT, "
    "sls_sales INT, sls_quantity INT, sls_price INT"
)

EXTRACTS = tuple(BRONZE_DDL)

SILVER_DDL = {
    "crm_cust_info": BRONZE_DDL["crm_cust_info"],
    "crm_prd_info": (
        "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost BIGINT, "
        "prd_line STRING, prd_start_dt DATE, prd_end_dt DATE"
    ),
    "crm_sales_details": (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
        "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "erp_cust_az12": BRONZE_DDL["erp_cust_az12"],
    "erp_loc_a101": BRONZE_DDL["erp_loc_a101"],
    "erp_px_cat_g1v2": BRONZE_DDL["erp_px_cat_g1v2"],
}

GOLD_DDL = {
    "dim_customers": (
        "customer_key STRING, customer_id BIGINT, customer_number STRING, first_name STRING, "
        "last_name STRING, country STRING, marital_status STRING, gender STRING, "
        "birthdate DATE, create_date DATE"
    ),
    "dim_products": (
        "product_key STRING, product_id BIGINT, product_number STRING, product_name STRING, "
        "category_id STRING, category STRING, subcategory STRING, maintenance STRING, cost BIGINT, "
        "product_line STRING, valid_from DATE, valid_to DATE, is_current INT"
    ),
    "fact_sales": (
        "order_number STRING, product_key STRING, customer_key STRING, order_date DATE, "
        "shipping_date DATE, due_date DATE, sales_amount INT, quantity INT, price INT, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
}

FACT_COLUMNS = [f.split()[0] for f in GOLD_DDL["fact_sales"].split(", ")]


def struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def columns(ddl: str) -> list[str]:
    return [f.name for f in struct(ddl).fields]
