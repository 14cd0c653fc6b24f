"""The warehouse by its older, procedural rules, and what the move to the current rules changed.

The older load decodes only short gender codes of the CRM, keeps a product's
history per packed key (category code included), stamps every silver table
and rejects order lines with an impossible date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_yyyymmdd
from starmart.plans import marts, staging, warehouse
from starmart.plans.clock import EXTRACT_CLOCK, Clock
from starmart.schemas import EXTRACTS, FACT_COLUMNS
from starmart.sources import storage
from starmart.sources.tables import read_by_source

ORDER_DATES = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
COMPARED = [c for c in FACT_COLUMNS if c != "dwh_create_date"]


def has_impossible_date(columns: list[str]) -> Column:
    """True where an integer of eight characters is no calendar date."""
    impossible = F.lit(False)
    for c in columns:
        eight = F.length(F.col(c).cast("string")) == 8
        impossible = impossible | F.coalesce(eight & parse_yyyymmdd(c).isNull(), F.lit(False))
    return impossible


def build_procedural_warehouse(
    spark: SparkSession, wh: warehouse.Warehouse, extracts: dict[str, DataFrame], clock: Clock = EXTRACT_CLOCK
) -> DataFrame:
    """Store the six silver tables, the rejected order lines and both dimensions; publish the star as views over them.

    The views are named ``procedural_dim_customers``, ``procedural_dim_products``
    and ``procedural_fact_sales``. Returns the fact lines with the gender and
    the end of validity of the rows that they were matched to.
    """
    lines = extracts["crm_sales_details"]
    rejected = has_impossible_date(ORDER_DATES)
    storage.staged_replace(spark, lines.where(rejected), wh.path("state", "rejected_sales_lines"), wh.scratch)
    models = staging.silver_models((extracts | {"crm_sales_details": lines.where(~rejected)}).__getitem__, clock, "procedural")
    for table in EXTRACTS:
        storage.staged_replace(spark, models[table], wh.path("silver", table), wh.scratch)

    silver = {table: wh.read(spark, "silver", table) for table in EXTRACTS}
    # Read back from storage, the dimensions show their real size, so small ones are joined without moving the order lines.
    for name, rows in warehouse.dimension_models(silver).items():
        storage.staged_replace(spark, rows, wh.path("gold", name), wh.scratch)
        warehouse.materialize_view(wh.read(spark, "gold", name), f"procedural_{name}")
    products, customers = warehouse.dimension_rows(spark, wh)
    sales = silver["crm_sales_details"]
    star = marts.sales_star(sales, products, customers, ["valid_to"], ["gender"], busy=marts.busy_customers(sales))
    return warehouse.materialize_view(star.select(*COMPARED, "gender", "valid_to"), "procedural_fact_sales")


def migration_parity_report(procedural: DataFrame, current: DataFrame) -> DataFrame:
    """Orders whose lines differ between two builds, as multisets of rows.

    Each order is reduced to counts and two sums of row hashes, in which equal
    rows of the two builds cancel out. The sums are formed before the shuffle,
    so neither a large order nor the lines without an order number gather in
    one task.
    """
    def side(fact: DataFrame, p: int, c: int) -> DataFrame:
        return fact.select(*COMPARED, F.lit(p).alias("p"), F.lit(c).alias("c"))

    # Hashes skip NULLs, so the places of the NULLs are hashed too.
    content = [*COMPARED, *[F.col(c).isNull() for c in COMPARED]]

    def surplus(seed: int) -> Column:
        return F.sum(F.pmod(F.xxhash64(F.lit(seed), *content), F.lit(2147483647)) * (F.col("p") - F.col("c")))

    orders = side(procedural, 1, 0).unionByName(side(current, 0, 1)).groupBy("order_number").agg(
        F.sum("p").alias("procedural_lines"),
        F.sum("c").alias("current_lines"),
        F.coalesce(F.sum(F.col("sales_amount") * F.col("p")), F.lit(0)).alias("procedural_amount"),
        F.coalesce(F.sum(F.col("sales_amount") * F.col("c")), F.lit(0)).alias("current_amount"),
        ((F.sum(F.col("p") - F.col("c")) != 0) | (surplus(1) != 0) | (surplus(2) != 0)).alias("differs"),
    )
    return orders.where("differs").drop("differs")


def run_procedural_variant_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return build_procedural_warehouse(spark, warehouse.job_warehouse(spark, "procedural_warehouse", root), read_by_source(spark, root))


def run_migration_parity_report(spark: SparkSession, root: str) -> DataFrame:
    return migration_parity_report(run_procedural_variant_warehouse(spark, root), marts.Star.for_extracts(spark, root).fact())


# ------------------------------------------------------- equivalent SQL (DuckDB)

_IMPOSSIBLE = " OR ".join(
    f"(length(CAST({c} AS VARCHAR)) = 8 AND try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') IS NULL)" for c in ORDER_DATES
)

_PACKED_PRODUCTS = """
SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS prd_key, prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(CAST(lead(prd_start_dt) OVER (
              PARTITION BY upper(rtrim(prd_key, ' '))
              ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST,
                       prd_cost NULLS FIRST, prd_line NULLS FIRST) AS DATE) - INTERVAL 1 DAY AS DATE) AS prd_end_dt
FROM crm_prd_info
"""

# The current star's SQL with the three models that the older rules define differently.
_PROCEDURAL_CTES = (
    marts.STAR_CTES.replace(staging.STAGE_PRODUCTS_SQL, _PACKED_PRODUCTS)
    .replace(staging.STAGE_SALES_SQL, f"SELECT * FROM ({staging.stage_sales_sql(f'(SELECT * FROM crm_sales_details WHERE NOT coalesce({_IMPOSSIBLE}, false))', 'NULL')})")
    .replace(
        staging.STAGE_CUSTOMERS_SQL,
        staging.STAGE_CUSTOMERS_SQL.replace("IN ('F', 'FEMALE')", "= 'F'").replace("IN ('M', 'MALE')", "= 'M'"),
    )
)

PROCEDURAL_VARIANT_WAREHOUSE_SQL = _PROCEDURAL_CTES + """
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price,
       CASE WHEN c_hit THEN c_gender ELSE 'n/a' END AS gender, p_valid_to AS valid_to
FROM star
"""

_NINE = ", ".join(COMPARED)

MIGRATION_PARITY_REPORT_SQL = f"""
WITH p AS ({PROCEDURAL_VARIANT_WAREHOUSE_SQL}), c AS ({marts.FACT_SALES_SQL}),
differing AS (
  SELECT order_number FROM (SELECT {_NINE} FROM p EXCEPT ALL SELECT {_NINE} FROM c)
  UNION
  SELECT order_number FROM (SELECT {_NINE} FROM c EXCEPT ALL SELECT {_NINE} FROM p))
SELECT d.order_number,
       (SELECT count(*) FROM p WHERE p.order_number IS NOT DISTINCT FROM d.order_number) AS procedural_lines,
       (SELECT count(*) FROM c WHERE c.order_number IS NOT DISTINCT FROM d.order_number) AS current_lines,
       CAST(coalesce((SELECT sum(sales_amount) FROM p WHERE p.order_number IS NOT DISTINCT FROM d.order_number), 0) AS BIGINT)
         AS procedural_amount,
       CAST(coalesce((SELECT sum(sales_amount) FROM c WHERE c.order_number IS NOT DISTINCT FROM d.order_number), 0) AS BIGINT)
         AS current_amount
FROM differing d
"""
