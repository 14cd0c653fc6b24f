"""How customers buy: repeat purchases by cohort, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.keys import join_key
from starmart.plans import staging
from starmart.sources.tables import read_extract


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers and revenue of each first-order month, by months since then.

    Lines are first reduced to one row per customer and month, so a customer
    with very many lines is a short group in every later step.
    """
    months = (
        sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
        .groupBy("sls_cust_id", month_start("sls_order_dt").alias("order_month"))
        .agg(F.sum("sls_sales").alias("revenue"))
    )
    first = F.min("order_month").over(Window.partitionBy("sls_cust_id"))
    cohorts = (
        months.withColumn("cohort_month", first)
        .withColumn("months_since", F.months_between("order_month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    )
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers", "revenue")


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with its lift over chance.

    An order counts once per product, so the pairs of one order are bounded
    by the catalogue, however many lines the order has.
    """
    baskets = (
        lines.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
        .select(F.col("sls_ord_num").alias("order_number"), join_key("sls_prd_key").alias("product"))
        .distinct()
    )
    orders = baskets.select(F.count_distinct("order_number")).scalar()
    counts = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    a = baskets.withColumnRenamed("product", "product_a")
    b = baskets.withColumnRenamed("product", "product_b")
    pairs = (
        a.join(b, "order_number").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    return (
        pairs.join(counts.toDF("product_a", "orders_a"), "product_a")
        .join(counts.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def run_customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customer_cohort_retention(staging.run_stage_sales(spark, root))


def run_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(read_extract(spark, root, "crm_sales_details"))


# ------------------------------------------------------- equivalent SQL (DuckDB)

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH s AS (
  SELECT sls_cust_id AS c, CAST(date_trunc('month', sls_order_dt) AS DATE) AS m, sls_sales AS v
  FROM ({staging.STAGE_SALES_SQL}) WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
f AS (SELECT c, min(m) AS cohort_month FROM s GROUP BY c),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT c) AS active_customers, CAST(coalesce(sum(v), 0) AS BIGINT) AS revenue
FROM s JOIN f USING (c) JOIN n USING (cohort_month) GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM crm_sales_details
  WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
c AS (SELECT p, count(*) AS n FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders_together, any_value(cx.n) AS orders_a, any_value(cy.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT o) FROM b) / (any_value(cx.n)::DOUBLE * any_value(cy.n)) AS lift
FROM b x JOIN b y ON x.o = y.o AND x.p < y.p JOIN c cx ON cx.p = x.p JOIN c cy ON cy.p = y.p
GROUP BY 1, 2
"""
