"""Approximate reports and audit sampling over the sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.operators import sketches
from starmart.plans import staging
from starmart.sources.tables import read_extract

# Seed and fraction of the registered audit sample.
AUDIT_SEED = 42
AUDIT_FRACTION = 0.01


def approx_distinct_customers_by_month(sales: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per order month (HLL sketches)."""
    return (
        sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
        .groupBy(month_start("sls_order_dt").alias("order_month"))
        .agg(sketches.approx_distinct("sls_cust_id").alias("customers"))
    )


def approx_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of order value per order year.

    Orders are summed exactly first (a bounded group per order); the
    per-year quantiles come from a mergeable percentile sketch.
    """
    orders = (
        sales.where(F.col("sls_ord_num").isNotNull())
        .groupBy("sls_ord_num")
        .agg(F.sum("sls_sales").cast("bigint").alias("value"), F.min("sls_order_dt").alias("first_date"))
        .where(F.col("value").isNotNull() & F.col("first_date").isNotNull())
    )
    return (
        orders.groupBy(F.year("first_date").alias("order_year"))
        .agg(F.count(F.lit(1)).alias("orders"), sketches.approx_quantiles("value", [0.5, 0.9]).alias("_q"))
        .select("order_year", "orders", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))
    )


def approx_top_products(raw_sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product numbers on at least ``min_share`` of all order lines, with their counts."""
    return sketches.heavy_hitters(raw_sales.select("sls_prd_key"), "sls_prd_key", min_share, "lines")


def sample_orders_for_audit(raw_sales: DataFrame, fraction: float = AUDIT_FRACTION, seed: int = AUDIT_SEED) -> DataFrame:
    """Whole orders, each chosen with probability ``fraction`` by a seeded hash of its number."""
    return sketches.sample_by_key(raw_sales, "sls_ord_num", fraction, seed)


def run_approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_by_month(staging.run_stage_sales(spark, root))


def run_approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_order_value_quantiles(staging.run_stage_sales(spark, root))


def run_approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_products(read_extract(spark, root, "crm_sales_details"))


def run_sample_orders_for_audit(spark: SparkSession, root: str) -> DataFrame:
    return sample_orders_for_audit(read_extract(spark, root, "crm_sales_details"))


# Equivalent SQL (DuckDB). The heavy-hitter counts are exact, so they have SQL;
# the other estimates are checked against exact answers within tolerance.
APPROX_TOP_PRODUCTS_SQL = """
SELECT sls_prd_key, count(*) AS lines FROM crm_sales_details WHERE sls_prd_key IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM crm_sales_details WHERE sls_prd_key IS NOT NULL)
"""
