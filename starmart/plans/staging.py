"""Silver models: one cleansing model per raw extract.

Each model is a function from the raw DataFrame to the cleansed one, built
from the generic operators. Only row-local expressions are used, except for
two per-key steps: the newest record per customer id (a partial aggregate)
and the validity dates of product versions (a window per product number).
The ``run_*`` functions read the extracts from a folder and return the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import join_key
from starmart.operators import cleanse, windows
from starmart.plans.clock import EXTRACT_CLOCK, Clock
from starmart.sources.tables import read_by_source, read_extract


def stage_customers(raw: DataFrame, long_forms: bool = True) -> DataFrame:
    """One clean row per customer id: the newest record, names trimmed, codes decoded.

    ``cst_key`` is left untrimmed; joins compare it in normalized form.
    """
    latest = windows.latest_per_key(
        cleanse.drop_null_keys(raw, ["cst_id"]),
        keys=["cst_id"],
        order_by=["cst_create_date"],
        tiebreak=["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"],
    )
    return (
        latest.transform(cleanse.trim_columns, ["cst_firstname", "cst_lastname"])
        .transform(cleanse.decode_marital_status, "cst_marital_status")
        .transform(cleanse.decode_gender, "cst_gndr", long_forms)
    )


def stage_products(raw: DataFrame, history: str = "product") -> DataFrame:
    """Every product version: key split, cost and line cleaned, validity rebuilt.

    With ``history="product"`` a product's history is all versions whose
    product number is equal in normalized form, ordered by start date. With
    ``history="packed"`` (the older procedural rule) it is all versions with
    the same packed key, category code included, ordered by the start
    timestamp, so a product that changes category keeps two open versions.
    Either way the source end date is discarded and rebuilt as the day
    before the next version starts.
    """
    if history == "packed":
        rebuilt = windows.scd2_intervals(raw, join_key("prd_key"), "prd_start_dt", "prd_end_dt", tiebreak=["prd_id"])
        return (
            rebuilt.transform(cleanse.split_product_key, "prd_key")
            .transform(cleanse.default_nulls, {"prd_cost": 0})
            .transform(cleanse.decode_product_line, "prd_line")
            .transform(cleanse.truncate_to_date, ["prd_start_dt", "prd_end_dt"])
        )
    prepared = (
        raw.transform(cleanse.split_product_key, "prd_key")
        .transform(cleanse.default_nulls, {"prd_cost": 0})
        .transform(cleanse.decode_product_line, "prd_line")
        .transform(cleanse.truncate_to_date, ["prd_start_dt", "prd_end_dt"])
    )
    return windows.scd2_intervals(prepared, join_key("prd_key"), "prd_start_dt", "prd_end_dt", tiebreak=["prd_id"])


def stage_sales(raw: DataFrame, run_ts: str, strict: bool = False) -> DataFrame:
    """Every order line with dates parsed and measures repaired; nothing dropped."""
    return (
        raw.transform(cleanse.parse_int_dates, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"], strict)
        .transform(cleanse.repair_measures, "sls_sales", "sls_quantity", "sls_price")
        .transform(cleanse.audit_stamp, run_ts)
    )


def stage_demographics(raw: DataFrame, as_of: str) -> DataFrame:
    """Customer number conformed, future birthdates removed, gender decoded."""
    return (
        raw.transform(cleanse.strip_key_prefix, "cid", "NAS")
        .transform(cleanse.null_future_dates, "bdate", as_of)
        .transform(cleanse.decode_gender, "gen")
    )


def stage_locations(raw: DataFrame) -> DataFrame:
    """Hyphens removed from the customer number, country names normalized."""
    return raw.transform(cleanse.strip_key_separators, "cid", "-").transform(cleanse.normalize_country, "cntry")


def stage_categories(raw: DataFrame) -> DataFrame:
    """The category table, passed through unchanged."""
    return cleanse.project_rename(raw, {"id": "id", "cat": "cat", "subcat": "subcat", "maintenance": "maintenance"})


# Options of the two rule sets: the current (declarative) one and the older procedural one.
VARIANTS = {
    "declarative": {"long_forms": True, "strict": False, "history": "product", "stamp_all": False},
    "procedural": {"long_forms": False, "strict": True, "history": "packed", "stamp_all": True},
}


def silver_models(read, clock: Clock = EXTRACT_CLOCK, variant: str = "declarative") -> dict[str, DataFrame]:
    """The six silver models over tables returned by ``read(name)``, under one rule set.

    The procedural variant decodes only short CRM gender codes, fails on an
    impossible 8-digit date, keeps product history on the packed key and
    stamps every silver table with the load time.
    """
    o = VARIANTS[variant]
    models = {
        "crm_cust_info": stage_customers(read("crm_cust_info"), long_forms=o["long_forms"]),
        "crm_prd_info": stage_products(read("crm_prd_info"), history=o["history"]),
        "crm_sales_details": stage_sales(read("crm_sales_details"), clock.run_ts, strict=o["strict"]),
        "erp_cust_az12": stage_demographics(read("erp_cust_az12"), clock.as_of),
        "erp_loc_a101": stage_locations(read("erp_loc_a101")),
        "erp_px_cat_g1v2": stage_categories(read("erp_px_cat_g1v2")),
    }
    if o["stamp_all"]:
        models = {t: m if "dwh_create_date" in m.columns else cleanse.audit_stamp(m, clock.run_ts) for t, m in models.items()}
    return models


def staged(spark: SparkSession, root: str, clock: Clock = EXTRACT_CLOCK) -> dict[str, DataFrame]:
    """All six silver models over the extracts in ``root``, keyed by table name."""
    return silver_models(read_by_source(spark, root).__getitem__, clock)


def run_stage_customers(spark: SparkSession, root: str) -> DataFrame:
    return stage_customers(read_extract(spark, root, "crm_cust_info"))


def run_stage_products(spark: SparkSession, root: str) -> DataFrame:
    return stage_products(read_extract(spark, root, "crm_prd_info"))


def run_stage_sales(spark: SparkSession, root: str) -> DataFrame:
    return stage_sales(read_extract(spark, root, "crm_sales_details"), EXTRACT_CLOCK.run_ts)


def run_stage_demographics(spark: SparkSession, root: str) -> DataFrame:
    return stage_demographics(read_extract(spark, root, "erp_cust_az12"), EXTRACT_CLOCK.as_of)


def run_stage_locations(spark: SparkSession, root: str) -> DataFrame:
    return stage_locations(read_extract(spark, root, "erp_loc_a101"))


def run_stage_categories(spark: SparkSession, root: str) -> DataFrame:
    return stage_categories(read_extract(spark, root, "erp_px_cat_g1v2"))


# Equivalent SQL (DuckDB) for each silver model, written independently of the
# DataFrame code and compared with it in tests. Tables are views named as the
# extracts. The extra sort keys after prd_id only make conflicting versions
# with equal start and id order deterministically, as the model does.

STAGE_CUSTOMERS_SQL = """
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
         AS cst_marital_status,
       CASE WHEN upper(trim(cst_gndr, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(cst_gndr, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
                    cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL)
WHERE rn = 1
"""

STAGE_PRODUCTS_SQL = """
WITH t AS (
  SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS prd_key, prd_nm,
         coalesce(prd_cost, 0) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
              WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
         CAST(prd_start_dt AS DATE) AS prd_start_dt
  FROM crm_prd_info)
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
              PARTITION BY upper(rtrim(prd_key, ' '))
              ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, cat_id ASC NULLS FIRST,
                       prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST,
                       prd_line ASC NULLS FIRST) - INTERVAL 1 DAY AS DATE) AS prd_end_dt
FROM t
"""


def int_date_sql(c: str) -> str:
    return (
        f"CASE WHEN length(CAST({c} AS VARCHAR)) = 8 "
        f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END AS {c}"
    )


def stage_sales_sql(source: str, stamp: str) -> str:
    """SELECT that stages order lines of ``source`` with load stamp expression ``stamp``."""
    return f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {int_date_sql('sls_order_dt')}, {int_date_sql('sls_ship_dt')}, {int_date_sql('sls_due_dt')},
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                 OR coalesce(sls_sales <> sls_quantity * abs(sls_price), false)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(trunc(sls_sales / nullif(sls_quantity, 0)) AS INTEGER) ELSE sls_price END AS sls_price,
       {stamp} AS dwh_create_date
FROM {source}
"""


STAGE_SALES_SQL = stage_sales_sql("crm_sales_details", "TIMESTAMP '2025-01-01 00:00:00'")

STAGE_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > DATE '2025-01-01' THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
FROM erp_cust_az12
"""

STAGE_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE trim(cntry, ' ') END AS cntry
FROM erp_loc_a101
"""

STAGE_CATEGORIES_SQL = "SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2"
