"""One wide sales table for reporting tools, and the trail of revenue from extract to fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.operators.quality import sorted_report
from starmart.plans import marts, staging
from starmart.plans.clock import EXTRACT_CLOCK
from starmart.session import work_folder
from starmart.sources import storage
from starmart.sources.tables import read_extract

CUSTOMER_COLUMNS = ["customer_id", "country", "gender", "birthdate"]
PRODUCT_COLUMNS = ["product_number", "product_name", "category", "subcategory", "product_line", "cost"]
WIDE_COLUMNS = ["order_number", "order_date", *CUSTOMER_COLUMNS, *PRODUCT_COLUMNS, "sales_amount", "quantity", "price"]


def wide_sales(star: marts.Star) -> DataFrame:
    """Each fact line with the attributes of the dimension rows that it was matched to."""
    return star.star(PRODUCT_COLUMNS, CUSTOMER_COLUMNS).select(
        *[F.col(c).cast("bigint") if c in ("customer_id", "cost") else F.col(c) for c in WIDE_COLUMNS]
    )


def reconcile_source_to_fact(raw_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and revenue per order month in the extract, after staging and in the fact.

    Both sides are reduced to one row per month before they meet, and lines
    without an order date form a month of their own.
    """
    staged = staging.stage_sales(raw_sales.withColumn("source_sales", F.col("sls_sales")), EXTRACT_CLOCK.run_ts)
    zero = F.lit(0).cast("bigint")
    source = staged.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("source_lines"),
        F.count_if(~F.col("sls_sales").eqNullSafe(F.col("source_sales"))).alias("repaired_lines"),
        zero.alias("fact_lines"),
        F.sum("source_sales").alias("source_amount"),
        F.sum("sls_sales").alias("staged_amount"),
        zero.alias("fact_amount"),
    )
    stored = fact.groupBy(month_start("order_date").alias("order_month")).agg(
        zero.alias("source_lines"), zero.alias("repaired_lines"), F.count(F.lit(1)).alias("fact_lines"),
        zero.alias("source_amount"), zero.alias("staged_amount"), F.sum("sales_amount").alias("fact_amount"),
    )
    measures = source.columns[1:]
    months = source.unionByName(stored).groupBy("order_month").agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in measures])
    return sorted_report(months, ["order_month"])


def run_publish_wide_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    folder = work_folder(spark, "wide_sales_mart", root)
    return storage.materialize_table(spark, wide_sales(marts.Star.for_extracts(spark, root)), f"{folder}/gold/wide_sales", folder)


def run_reconcile_source_to_fact(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_source_to_fact(read_extract(spark, root, "crm_sales_details"), marts.Star.for_extracts(spark, root).fact())


# ------------------------------------------------------- equivalent SQL (DuckDB)

PUBLISH_WIDE_SALES_MART_SQL = marts.STAR_CTES + """
SELECT order_number, order_date,
       CASE WHEN c_hit THEN c_customer_id ELSE -1 END AS customer_id, CASE WHEN c_hit THEN c_country ELSE 'n/a' END AS country,
       CASE WHEN c_hit THEN c_gender ELSE 'n/a' END AS gender, c_birthdate AS birthdate,
       CASE WHEN p_hit THEN p_product_number ELSE 'n/a' END AS product_number,
       CASE WHEN p_hit THEN p_product_name ELSE 'Unknown' END AS product_name,
       CASE WHEN p_hit THEN p_category ELSE 'n/a' END AS category, CASE WHEN p_hit THEN p_subcategory ELSE 'n/a' END AS subcategory,
       CASE WHEN p_hit THEN p_product_line ELSE 'n/a' END AS product_line, CASE WHEN p_hit THEN p_cost ELSE 0 END AS cost,
       sales_amount, quantity, price
FROM star
"""

RECONCILE_SOURCE_TO_FACT_SQL = marts.STAR_CTES + f""",
months AS (
  SELECT date_trunc('month', sls_order_dt) AS m, 1 AS s, (sls_sales IS DISTINCT FROM original)::INT AS r, 0 AS f,
         original AS sa, sls_sales AS ta, 0 AS fa
  FROM ({staging.stage_sales_sql("crm_sales_details", "crm_sales_details.sls_sales AS original, NULL")})
  UNION ALL
  SELECT date_trunc('month', order_date), 0, 0, 1, 0, 0, sales_amount FROM star)
SELECT CAST(m AS DATE) AS order_month, CAST(sum(s) AS BIGINT) AS source_lines, CAST(sum(r) AS BIGINT) AS repaired_lines,
       CAST(sum(f) AS BIGINT) AS fact_lines, CAST(coalesce(sum(sa), 0) AS BIGINT) AS source_amount,
       CAST(coalesce(sum(ta), 0) AS BIGINT) AS staged_amount, CAST(coalesce(sum(fa), 0) AS BIGINT) AS fact_amount
FROM months GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
