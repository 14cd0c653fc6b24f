"""Running revenue per order day from the delta-file stream.

Lines count when their order date is known and they were delivered at most
``max_lag_days`` days after it; later lines are counted separately as late.
The rule is per line, so the totals do not depend on how files fall into
micro-batches. State holds one row per order day, a set bounded by the
calendar, so no watermark is needed to bound it (an event-time watermark
would also let one far-future order date discard every later line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import parse_yyyymmdd
from starmart.operators import cleanse
from starmart.plans import staging, warehouse
from starmart.plans.deltas import PARSED_LINES_CTE
from starmart.sources import delta_files
from starmart.sources.tables import table_path
from starmart.streaming.source import delta_line_stream

MAX_LAG_DAYS = 10


def daily_revenue_state(lines: DataFrame, max_lag_days: int = MAX_LAG_DAYS) -> DataFrame:
    """Per order day: counted lines, their revenue and late lines (works on streams)."""
    accepted = delta_files.accepted_lines(lines).withColumn("order_day", parse_yyyymmdd("sls_order_dt"))
    repaired = accepted.withColumn("sales", cleanse.repaired_sales("sls_sales", "sls_quantity", "sls_price"))
    lag = F.datediff(F.to_date("delivered_at"), F.col("order_day"))
    on_time = lag <= max_lag_days
    return (
        repaired.where(F.col("order_day").isNotNull())
        .groupBy("order_day")
        .agg(
            F.count_if(on_time).alias("lines"),
            F.sum(F.when(on_time, F.col("sales"))).cast("bigint").alias("revenue"),
            F.count_if(~on_time).alias("late_lines"),
        )
    )


def daily_revenue(state: DataFrame) -> DataFrame:
    """The report: order days with counted lines."""
    return state.where(F.col("lines") > 0).select("order_day", "lines", "revenue")


def start_daily_revenue(
    spark: SparkSession, source_path: str, result_path: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the per-day table at ``result_path``; each batch rewrites the bounded state."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (
        daily_revenue_state(delta_line_stream(spark, source_path, max_files_per_trigger))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse.job_warehouse(spark, "stream_daily_revenue", root)
    result = wh.path("streams", "daily_revenue")
    start_daily_revenue(spark, table_path(root, "crm_sales_delta_lines"), result, wh.path("checkpoints", "daily_revenue")).awaitTermination()
    return daily_revenue(spark.read.parquet(result))


# ------------------------------------------------------- equivalent SQL (DuckDB)

STREAM_DAILY_REVENUE_SQL = PARSED_LINES_CTE + f"""
, a AS (
  SELECT {staging.int_date_sql("sls_order_dt").replace(" AS sls_order_dt", " AS order_day")},
         CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR coalesce(sls_sales <> sls_quantity * abs(sls_price), false)
              THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sales,
         delivered_at
  FROM parsed WHERE accepted)
SELECT order_day, count(*) AS lines, CAST(sum(sales) AS BIGINT) AS revenue FROM a
WHERE order_day IS NOT NULL AND CAST(delivered_at AS DATE) - order_day <= {MAX_LAG_DAYS}
GROUP BY 1
"""
