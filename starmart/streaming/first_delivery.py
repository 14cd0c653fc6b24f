"""First delivery of each order number, from the delta-file stream.

Each micro-batch stores how many lines of each order each file had, in a
partition of its own, so a replayed batch overwrites itself. The report adds
the counts up: a file may arrive in several parts, and in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.plans import warehouse
from starmart.plans.deltas import PARSED_LINES_CTE
from starmart.sources import delta_files
from starmart.sources.tables import table_path
from starmart.streaming.source import delta_line_stream

COUNTS_DDL = "sls_ord_num STRING, file_name STRING, delivered_at TIMESTAMP_NTZ, lines BIGINT, batch_id BIGINT"


def delivery_counts(lines: DataFrame) -> DataFrame:
    """Accepted lines per order number and file."""
    accepted = delta_files.accepted_lines(lines).where(F.col("sls_ord_num").isNotNull())
    return accepted.groupBy("sls_ord_num", "file_name").agg(
        F.max("delivered_at").alias("delivered_at"), F.count(F.lit(1)).alias("lines")
    )


def start_first_delivery(
    spark: SparkSession, source_path: str, counts_path: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        (
            delivery_counts(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(counts_path)
        )

    writer = (
        delta_line_stream(spark, source_path, max_files_per_trigger)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def first_delivery_report(counts: DataFrame) -> DataFrame:
    """Each order's earliest file, its lines there, and the number of other files that carry it."""
    files = counts.groupBy("sls_ord_num", "file_name").agg(F.max("delivered_at").alias("delivered_at"), F.sum("lines").alias("lines"))
    orders = files.groupBy("sls_ord_num").agg(
        F.min(F.struct("delivered_at", "file_name", "lines")).alias("first"), F.count(F.lit(1)).alias("files")
    )
    return orders.select(
        "sls_ord_num", F.col("first.file_name").alias("first_file"), F.col("first.delivered_at").alias("first_delivered"),
        F.col("first.lines").alias("lines_in_first"), (F.col("files") - 1).alias("later_files"),
    )


def run_stream_first_delivery_per_order(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse.job_warehouse(spark, "stream_first_delivery_per_order", root)
    counts = wh.path("streams", "delivery_counts")
    start_first_delivery(
        spark, table_path(root, "crm_sales_delta_lines"), counts, wh.path("checkpoints", "delivery_counts")
    ).awaitTermination()
    return first_delivery_report(spark.read.schema(COUNTS_DDL).parquet(counts))


# ------------------------------------------------------- equivalent SQL (DuckDB)

STREAM_FIRST_DELIVERY_PER_ORDER_SQL = PARSED_LINES_CTE + """
, per_file AS (
  SELECT sls_ord_num, file_name, max(delivered_at) AS d, count(*) AS n FROM parsed
  WHERE accepted AND sls_ord_num IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY sls_ord_num ORDER BY d, file_name) AS rn,
         count(*) OVER (PARTITION BY sls_ord_num) AS c
  FROM per_file)
SELECT sls_ord_num, file_name AS first_file, d AS first_delivered, n AS lines_in_first, c - 1 AS later_files
FROM r WHERE rn = 1
"""
