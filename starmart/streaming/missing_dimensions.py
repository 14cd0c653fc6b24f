"""Flag streamed delta lines whose customer or product is not yet known.

A stream-static left join: the distinct customer ids and normalized product
numbers are stored once as small tables, and each micro-batch of accepted
lines joins them. Flagged lines go to a file sink, whose checkpoint makes
the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.keys import join_key
from starmart.plans import staging, warehouse
from starmart.plans.deltas import PARSED_LINES_BODY
from starmart.plans.marts import STAGED_CTES
from starmart.sources import delta_files
from starmart.sources.tables import read_extract, table_path
from starmart.streaming.source import delta_line_stream


def known_keys(customers: DataFrame, products: DataFrame, customers_path: str, products_path: str) -> None:
    """Store the distinct customer ids and normalized product numbers."""
    customers.select(F.col("cst_id").alias("_cid")).where(F.col("_cid").isNotNull()).distinct().write.mode(
        "overwrite"
    ).parquet(customers_path)
    products.select(join_key("prd_key").alias("_pkey")).where(F.col("_pkey").isNotNull()).distinct().write.mode(
        "overwrite"
    ).parquet(products_path)


def missing_dimension_lines(lines: DataFrame, customer_ids: DataFrame, product_keys: DataFrame) -> DataFrame:
    """Accepted lines whose customer id or product number has no dimension row."""
    accepted = delta_files.accepted_lines(lines).withColumn("_skey", join_key("sls_prd_key"))
    cust = customer_ids.withColumn("_c_hit", F.lit(True))
    prod = product_keys.withColumn("_p_hit", F.lit(True))
    joined = accepted.join(cust, accepted["sls_cust_id"] == cust["_cid"], "left").join(
        prod, F.col("_skey") == prod["_pkey"], "left"
    )
    return joined.select(
        "file_name", "line_no", "sls_ord_num",
        F.col("_c_hit").isNull().alias("customer_missing"),
        F.col("_p_hit").isNull().alias("product_missing"),
    ).where(F.col("customer_missing") | F.col("product_missing"))


def start_missing_dimensions(
    spark: SparkSession, source_path: str, customers_path: str, products_path: str, sink_path: str,
    checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    flagged = missing_dimension_lines(
        delta_line_stream(spark, source_path, max_files_per_trigger),
        spark.read.parquet(customers_path),
        spark.read.parquet(products_path),
    )
    writer = flagged.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_stream_missing_dimension_lines(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse.job_warehouse(spark, "stream_missing_dimension_lines", root)
    customers, products = wh.path("streams", "known_customers"), wh.path("streams", "known_products")
    known_keys(
        staging.stage_customers(read_extract(spark, root, "crm_cust_info")),
        staging.stage_products(read_extract(spark, root, "crm_prd_info")),
        customers, products,
    )
    sink = wh.path("streams", "missing_dimension_lines")
    start_missing_dimensions(
        spark, table_path(root, "crm_sales_delta_lines"), customers, products, sink,
        wh.path("checkpoints", "missing_dimension_lines"),
    ).awaitTermination()
    return spark.read.parquet(sink)


# ------------------------------------------------------- equivalent SQL (DuckDB)

STREAM_MISSING_DIMENSION_LINES_SQL = STAGED_CTES + PARSED_LINES_BODY.strip() + """
, a AS (
  SELECT file_name, line_no, sls_ord_num,
         NOT EXISTS (SELECT 1 FROM stage_customers c WHERE c.cst_id = parsed.sls_cust_id) AS customer_missing,
         NOT EXISTS (SELECT 1 FROM stage_products p
                     WHERE upper(rtrim(p.prd_key, ' ')) = upper(rtrim(parsed.sls_prd_key, ' '))) AS product_missing
  FROM parsed WHERE accepted)
SELECT * FROM a WHERE customer_missing OR product_missing
"""
