"""The warehouse's quality checks, over bronze, silver and gold tables.

Each check takes a ``Layers`` bundle and returns its violating rows. The
declared checks (not-null, unique, relationship) return one count row per
declaration instead. ``CHECKS`` lists them all for the quality suite.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.plans.clock import EXTRACT_CLOCK, Clock
from starmart.plans.marts import STAGED_CTES, STAR_CTES, Star
from starmart.sources.tables import read_extract


@dataclass
class Layers:
    """The tables the checks read: raw extracts, silver models, gold models."""

    bronze: dict[str, DataFrame]
    silver: dict[str, DataFrame]
    gold: dict[str, DataFrame]
    clock: Clock = EXTRACT_CLOCK

    @staticmethod
    def from_extracts(spark: SparkSession, root: str, clock: Clock = EXTRACT_CLOCK) -> "Layers":
        star = Star.for_extracts(spark, root, clock)
        bronze = {t: read_extract(spark, root, t) for t in ("crm_cust_info", "crm_prd_info", "crm_sales_details")}
        gold = {"dim_customers": star.dim_customers(), "dim_products": star.dim_products(), "fact_sales": star.fact()}
        return Layers(bronze, star.silver, gold, clock)


def check_customer_id_primary_key(t: Layers) -> DataFrame:
    return quality.check_primary_key(t.bronze["crm_cust_info"], ["cst_id"])


def check_product_id_primary_key(t: Layers) -> DataFrame:
    return quality.check_primary_key(t.bronze["crm_prd_info"], ["prd_id"])


def check_untrimmed_values(t: Layers) -> DataFrame:
    return (
        quality.check_untrimmed(t.silver["crm_cust_info"], "crm_cust_info", ["cst_key"])
        .unionByName(quality.check_untrimmed(t.silver["crm_prd_info"], "crm_prd_info", ["prd_nm"]))
        .unionByName(
            quality.check_untrimmed(t.silver["erp_px_cat_g1v2"], "erp_px_cat_g1v2", ["cat", "subcat", "maintenance"])
        )
    )


def check_product_cost(t: Layers) -> DataFrame:
    return quality.check_non_negative(t.silver["crm_prd_info"], "prd_cost").select("prd_id", "prd_key", "prd_cost")


def check_version_intervals(t: Layers) -> DataFrame:
    return quality.check_validity_interval(t.silver["crm_prd_info"], "prd_start_dt", "prd_end_dt").select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def check_bronze_due_dates(t: Layers) -> DataFrame:
    return quality.check_int_dates(t.bronze["crm_sales_details"], "sls_due_dt")


def check_sales_date_order(t: Layers) -> DataFrame:
    return quality.check_date_order(t.silver["crm_sales_details"], "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def check_sales_consistency(t: Layers) -> DataFrame:
    return quality.check_sales_consistency(t.silver["crm_sales_details"], "sls_sales", "sls_quantity", "sls_price")


def check_birthdate_range(t: Layers) -> DataFrame:
    return quality.check_date_range(t.silver["erp_cust_az12"], "bdate", "1924-01-01", t.clock.as_of)


def check_star_connectivity(t: Layers) -> DataFrame:
    g = t.gold
    return quality.check_star_connectivity(g["fact_sales"], g["dim_customers"], g["dim_products"])


def check_dimension_key_duplicates(t: Layers) -> DataFrame:
    def dups(name: str, key: str) -> DataFrame:
        return quality.duplicate_key_counts(t.gold[name], [key]).select(
            F.lit(name).alias("dimension"), F.col(key).alias("key_value"), "duplicate_count"
        )

    return dups("dim_customers", "customer_key").unionByName(dups("dim_products", "product_key"))


# Declared not-null columns, per model.
NOT_NULL_DECLARATIONS = {
    "stage_customers": ("silver", "crm_cust_info", ["cst_id", "cst_key"]),
    "stage_products": ("silver", "crm_prd_info", ["prd_id", "prd_key"]),
    "stage_sales": ("silver", "crm_sales_details", ["sls_ord_num", "sls_quantity", "sls_sales"]),
    "stage_demographics": ("silver", "erp_cust_az12", ["cid"]),
    "stage_locations": ("silver", "erp_loc_a101", ["cid"]),
    "dim_customers": ("gold", "dim_customers", ["customer_key"]),
    "dim_products": ("gold", "dim_products", ["product_key"]),
    "fact_sales": ("gold", "fact_sales", ["order_number", "product_key", "customer_key"]),
}

# Declared unique columns: (model, layer, table, column).
UNIQUE_DECLARATIONS = [
    ("stage_customers", "silver", "crm_cust_info", "cst_id"),
    ("stage_products", "silver", "crm_prd_info", "prd_id"),
    ("dim_customers", "gold", "dim_customers", "customer_key"),
    ("dim_products", "gold", "dim_products", "product_key"),
]

# Declared relationships: (child table, child column, parent table, parent column).
RELATIONSHIP_DECLARATIONS = [
    ("fact_sales", "customer_key", "dim_customers", "customer_key"),
    ("fact_sales", "product_key", "dim_products", "product_key"),
]


def _layer(t: Layers, layer: str) -> dict[str, DataFrame]:
    return t.silver if layer == "silver" else t.gold


def check_declared_not_null(t: Layers) -> DataFrame:
    """NULL counts of every declared not-null column; one scan per model."""
    parts = [
        quality.null_counts(_layer(t, layer)[table], model, cols)
        for model, (layer, table, cols) in NOT_NULL_DECLARATIONS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_checks(clock: Clock) -> dict[str, tuple[str, dict[str, Column]]]:
    """Per silver table: the column that names a record, and the checks that look at one row at a time."""
    missing = {table: quality.is_missing(*cols) for layer, table, cols in NOT_NULL_DECLARATIONS.values() if layer == "silver"}
    checks = {
        "crm_cust_info": ("cst_id", {"check_untrimmed_values": quality.is_untrimmed("cst_key")}),
        "crm_prd_info": ("prd_id", {
            "check_untrimmed_values": quality.is_untrimmed("prd_nm"), "check_product_cost": quality.is_negative_or_missing("prd_cost"),
            "check_version_intervals": quality.ends_early("prd_start_dt", "prd_end_dt"),
        }),
        "crm_sales_details": ("sls_ord_num", {
            "check_sales_date_order": quality.is_after("sls_order_dt", ["sls_ship_dt", "sls_due_dt"]),
            "check_sales_consistency": quality.is_inconsistent("sls_sales", "sls_quantity", "sls_price"),
        }),
        "erp_cust_az12": ("cid", {"check_birthdate_range": quality.is_outside("bdate", "1924-01-01", clock.as_of)}),
        "erp_loc_a101": ("cid", {}),
        "erp_px_cat_g1v2": ("id", {"check_untrimmed_values": quality.is_untrimmed("cat", "subcat", "maintenance")}),
    }
    return {
        table: (record, found | ({"check_declared_not_null": missing[table]} if table in missing else {})) for table, (record, found) in checks.items()
    }


def faulty_rows(t: Layers) -> dict[str, DataFrame]:
    """The rows of each silver table that fail a row check, with the names of all they fail; one scan per table."""
    return {
        table: quality.with_failed_checks(t.silver[table], found).where(F.size("failed_checks") > 0)
        for table, (_, found) in row_checks(t.clock).items()
    }


def faulty_records_worklist(t: Layers) -> DataFrame:
    """Each faulty silver record with all the checks it fails, and how many rows that holds for: what the source systems have to correct."""
    records = row_checks(t.clock)
    parts = [
        rows.select(F.lit(table).alias("table_name"), F.col(records[table][0]).cast("string").alias("record_id"), "failed_checks")
        for table, rows in faulty_rows(t).items()
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "record_id", "failed_checks").agg(F.count(F.lit(1)).alias("rows"))


def check_declared_unique(t: Layers) -> DataFrame:
    parts = [
        quality.check_unique(_layer(t, layer)[table], col).agg(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.count(F.lit(1)).alias("repeated_values")
        )
        for model, layer, table, col in UNIQUE_DECLARATIONS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_declared_relationships(t: Layers) -> DataFrame:
    parts = [
        quality.check_relationship(t.gold[child], ccol, t.gold[parent], pcol).agg(
            F.lit(f"{child}.{ccol}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("orphans"),
        )
        for child, ccol, parent, pcol in RELATIONSHIP_DECLARATIONS
    ]
    return parts[0].unionByName(parts[1])


def value_profiles(t: Layers) -> DataFrame:
    """Distinct values of the decoded and normalized silver columns."""
    s = t.silver
    return (
        quality.distinct_values(s["crm_cust_info"], ["cst_marital_status", "cst_gndr"])
        .unionByName(quality.distinct_values(s["crm_prd_info"], ["prd_line"]))
        .unionByName(quality.distinct_values(s["erp_loc_a101"], ["cntry"]))
        .unionByName(quality.distinct_values(s["erp_px_cat_g1v2"], ["maintenance"]))
    )


# Every check of the quality suite, by name, with how its failures count:
# "rows" counts violating rows; a column name sums that count column.
CHECKS: dict[str, tuple[Callable[[Layers], DataFrame], str]] = {
    "check_customer_id_primary_key": (check_customer_id_primary_key, "rows"),
    "check_product_id_primary_key": (check_product_id_primary_key, "rows"),
    "check_untrimmed_values": (check_untrimmed_values, "rows"),
    "check_product_cost": (check_product_cost, "rows"),
    "check_version_intervals": (check_version_intervals, "rows"),
    "check_bronze_due_dates": (check_bronze_due_dates, "rows"),
    "check_sales_date_order": (check_sales_date_order, "rows"),
    "check_sales_consistency": (check_sales_consistency, "rows"),
    "check_birthdate_range": (check_birthdate_range, "rows"),
    "check_star_connectivity": (check_star_connectivity, "rows"),
    "check_dimension_key_duplicates": (check_dimension_key_duplicates, "rows"),
    "check_declared_not_null": (check_declared_not_null, "null_count"),
    "check_declared_unique": (check_declared_unique, "repeated_values"),
    "check_declared_relationships": (check_declared_relationships, "orphans"),
}


# Checks whose violations all lie in the rows that ``faulty_rows`` finds.
ROW_CHECKS = {
    "check_untrimmed_values", "check_product_cost", "check_version_intervals", "check_sales_date_order", "check_sales_consistency",
    "check_birthdate_range", "check_declared_not_null",
}


def _runner(check: Callable[[Layers], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, root: str) -> DataFrame:
        return check(Layers.from_extracts(spark, root))

    run.__name__ = f"run_{check.__name__}"
    run.__doc__ = check.__doc__
    return run


run_check_customer_id_primary_key = _runner(check_customer_id_primary_key)
run_check_product_id_primary_key = _runner(check_product_id_primary_key)
run_check_untrimmed_values = _runner(check_untrimmed_values)
run_check_product_cost = _runner(check_product_cost)
run_check_version_intervals = _runner(check_version_intervals)
run_check_bronze_due_dates = _runner(check_bronze_due_dates)
run_check_sales_date_order = _runner(check_sales_date_order)
run_check_sales_consistency = _runner(check_sales_consistency)
run_check_birthdate_range = _runner(check_birthdate_range)
run_check_star_connectivity = _runner(check_star_connectivity)
run_check_dimension_key_duplicates = _runner(check_dimension_key_duplicates)
run_check_declared_not_null = _runner(check_declared_not_null)
run_check_declared_unique = _runner(check_declared_unique)
run_check_declared_relationships = _runner(check_declared_relationships)
run_value_profiles = _runner(value_profiles)
run_faulty_records_worklist = _runner(faulty_records_worklist)


# ------------------------------------------------------- equivalent SQL (DuckDB)

_STAGED = STAGED_CTES.rstrip().rstrip(",")

CHECK_CUSTOMER_ID_PRIMARY_KEY_SQL = """
SELECT cst_id, count(*) AS duplicate_count FROM crm_cust_info GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL
"""

CHECK_PRODUCT_ID_PRIMARY_KEY_SQL = """
SELECT prd_id, count(*) AS duplicate_count FROM crm_prd_info GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL
"""

CHECK_UNTRIMMED_VALUES_SQL = _STAGED + """
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value FROM stage_customers
 WHERE cst_key <> trim(cst_key, ' ')
UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM stage_products WHERE prd_nm <> trim(prd_nm, ' ')
UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM stage_categories WHERE cat <> trim(cat, ' ')
UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM stage_categories WHERE subcat <> trim(subcat, ' ')
UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM stage_categories
 WHERE maintenance <> trim(maintenance, ' ')
"""

CHECK_PRODUCT_COST_SQL = _STAGED + """
SELECT prd_id, prd_key, prd_cost FROM stage_products WHERE prd_cost < 0 OR prd_cost IS NULL
"""

CHECK_VERSION_INTERVALS_SQL = _STAGED + """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM stage_products WHERE prd_end_dt < prd_start_dt
"""

CHECK_BRONZE_DUE_DATES_SQL = """
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101
"""

CHECK_SALES_DATE_ORDER_SQL = _STAGED + """
SELECT * FROM stage_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""

CHECK_SALES_CONSISTENCY_SQL = _STAGED + """
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM stage_sales
WHERE sls_sales <> sls_quantity * sls_price OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
"""

CHECK_BIRTHDATE_RANGE_SQL = _STAGED + """
SELECT DISTINCT bdate FROM stage_demographics WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'
"""

CHECK_STAR_CONNECTIVITY_SQL = STAR_CTES + """
SELECT order_number, product_key, customer_key, order_date,
       customer_key NOT IN (SELECT customer_key FROM customer_rows) AS customer_missing,
       product_key NOT IN (SELECT product_key FROM product_rows) AS product_missing
FROM star
WHERE customer_key NOT IN (SELECT customer_key FROM customer_rows)
   OR product_key NOT IN (SELECT product_key FROM product_rows)
"""

_DIMS_SQL = STAR_CTES + """
, dim_customers AS (
  SELECT customer_key FROM customer_rows UNION ALL SELECT '274B68192B056E268F128FF63BFCD4A4'),
dim_products AS (
  SELECT product_key FROM product_rows UNION ALL SELECT '274B68192B056E268F128FF63BFCD4A4')
"""

CHECK_DIMENSION_KEY_DUPLICATES_SQL = _DIMS_SQL + """
SELECT 'dim_customers' AS dimension, customer_key AS key_value, count(*) AS duplicate_count
FROM dim_customers GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_key, count(*) FROM dim_products GROUP BY product_key HAVING count(*) > 1
"""

CHECK_DECLARED_NOT_NULL_SQL = _DIMS_SQL + """
SELECT 'stage_customers' AS model, 'cst_id' AS column_name, count(*) FILTER (WHERE cst_id IS NULL) AS null_count
  FROM stage_customers
UNION ALL SELECT 'stage_customers', 'cst_key', count(*) FILTER (WHERE cst_key IS NULL) FROM stage_customers
UNION ALL SELECT 'stage_products', 'prd_id', count(*) FILTER (WHERE prd_id IS NULL) FROM stage_products
UNION ALL SELECT 'stage_products', 'prd_key', count(*) FILTER (WHERE prd_key IS NULL) FROM stage_products
UNION ALL SELECT 'stage_sales', 'sls_ord_num', count(*) FILTER (WHERE sls_ord_num IS NULL) FROM stage_sales
UNION ALL SELECT 'stage_sales', 'sls_quantity', count(*) FILTER (WHERE sls_quantity IS NULL) FROM stage_sales
UNION ALL SELECT 'stage_sales', 'sls_sales', count(*) FILTER (WHERE sls_sales IS NULL) FROM stage_sales
UNION ALL SELECT 'stage_demographics', 'cid', count(*) FILTER (WHERE cid IS NULL) FROM stage_demographics
UNION ALL SELECT 'stage_locations', 'cid', count(*) FILTER (WHERE cid IS NULL) FROM stage_locations
UNION ALL SELECT 'dim_customers', 'customer_key', count(*) FILTER (WHERE customer_key IS NULL) FROM dim_customers
UNION ALL SELECT 'dim_products', 'product_key', count(*) FILTER (WHERE product_key IS NULL) FROM dim_products
UNION ALL SELECT 'fact_sales', 'order_number', count(*) FILTER (WHERE order_number IS NULL) FROM star
UNION ALL SELECT 'fact_sales', 'product_key', count(*) FILTER (WHERE product_key IS NULL) FROM star
UNION ALL SELECT 'fact_sales', 'customer_key', count(*) FILTER (WHERE customer_key IS NULL) FROM star
"""

CHECK_DECLARED_UNIQUE_SQL = _DIMS_SQL + """
SELECT 'stage_customers' AS model, 'cst_id' AS column_name,
       (SELECT count(*) FROM (SELECT cst_id FROM stage_customers WHERE cst_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_values
UNION ALL SELECT 'stage_products', 'prd_id', (SELECT count(*) FROM (SELECT prd_id FROM stage_products
  WHERE prd_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_customers', 'customer_key', (SELECT count(*) FROM (SELECT customer_key FROM dim_customers
  WHERE customer_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_products', 'product_key', (SELECT count(*) FROM (SELECT product_key FROM dim_products
  WHERE product_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
"""

CHECK_DECLARED_RELATIONSHIPS_SQL = _DIMS_SQL + """
SELECT 'fact_sales.customer_key' AS child, 'dim_customers.customer_key' AS parent,
       count(*) FILTER (WHERE customer_key IS NOT NULL
                          AND customer_key NOT IN (SELECT customer_key FROM dim_customers)) AS orphans FROM star
UNION ALL
SELECT 'fact_sales.product_key', 'dim_products.product_key',
       count(*) FILTER (WHERE product_key IS NOT NULL
                          AND product_key NOT IN (SELECT product_key FROM dim_products)) FROM star
"""

VALUE_PROFILES_SQL = _STAGED + """
SELECT DISTINCT 'cst_marital_status' AS column_name, cst_marital_status AS value FROM stage_customers
UNION SELECT DISTINCT 'cst_gndr', cst_gndr FROM stage_customers
UNION SELECT DISTINCT 'prd_line', prd_line FROM stage_products
UNION SELECT DISTINCT 'cntry', cntry FROM stage_locations
UNION SELECT DISTINCT 'maintenance', maintenance FROM stage_categories
"""


def _faulty_sql(model: str, table: str, record: str, found: dict[str, str]) -> str:
    names = ", ".join(f"CASE WHEN {found[name]} THEN '{name}' END" for name in sorted(found))
    return f"SELECT '{table}' AS table_name, CAST({record} AS VARCHAR) AS record_id, list_filter([{names}], lambda x: x IS NOT NULL) AS failed_checks FROM {model}"


FAULTY_RECORDS_WORKLIST_SQL = _STAGED + ", faulty AS (" + "\nUNION ALL ".join([
    _faulty_sql("stage_customers", "crm_cust_info", "cst_id", {
        "check_untrimmed_values": "cst_key <> trim(cst_key, ' ')", "check_declared_not_null": "cst_id IS NULL OR cst_key IS NULL"}),
    _faulty_sql("stage_products", "crm_prd_info", "prd_id", {
        "check_untrimmed_values": "prd_nm <> trim(prd_nm, ' ')", "check_product_cost": "prd_cost < 0 OR prd_cost IS NULL",
        "check_version_intervals": "prd_end_dt < prd_start_dt", "check_declared_not_null": "prd_id IS NULL OR prd_key IS NULL"}),
    _faulty_sql("stage_sales", "crm_sales_details", "sls_ord_num", {
        "check_sales_date_order": "sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt",
        "check_sales_consistency": "NOT coalesce(sls_sales = sls_quantity * sls_price AND sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0, false)",
        "check_declared_not_null": "sls_ord_num IS NULL OR sls_quantity IS NULL OR sls_sales IS NULL"}),
    _faulty_sql("stage_demographics", "erp_cust_az12", "cid", {
        "check_birthdate_range": "bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'", "check_declared_not_null": "cid IS NULL"}),
    _faulty_sql("stage_locations", "erp_loc_a101", "cid", {"check_declared_not_null": "cid IS NULL"}),
    _faulty_sql("stage_categories", "erp_px_cat_g1v2", "id", {
        "check_untrimmed_values": "cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintenance <> trim(maintenance, ' ')"}),
]) + """)
SELECT table_name, record_id, failed_checks, count(*) AS rows FROM faulty WHERE len(failed_checks) > 0 GROUP BY ALL
"""
