"""Streaming ingest of delta files into the stored sales fact.

Each micro-batch is handed to the batch incremental job, which skips lines
it has already applied, quarantines rejected lines, and merges whole orders
into the touched months. The stream checkpoint records which source files
were read and the warehouse records which delta lines reached the fact;
together they make every line count exactly once across stops, restarts and
replays of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans import warehouse
from starmart.plans.warehouse import Warehouse
from starmart.sources import storage
from starmart.sources.tables import table_path
from starmart.streaming.source import delta_line_stream


def start_fact_ingest(
    spark: SparkSession,
    wh: Warehouse,
    source_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_rejects: int = 0,
) -> StreamingQuery:
    """Start the ingest query; with ``available_now`` it stops when caught up."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse.apply_delta_files(batch.sparkSession, wh, batch, max_rejects)

    writer = (
        delta_line_stream(spark, source_path, max_files_per_trigger)
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .queryName("starmart_fact_ingest")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_stream_sales_delta_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse once, then ingest every delivered delta file as a stream.

    A rerun finds the fact and the checkpoint in place and resumes; with no
    new files it changes nothing.
    """
    wh = warehouse.job_warehouse(spark, "stream_sales_delta_ingest", root)
    if not storage.is_table(spark, wh.path("gold", "fact_sales")):
        warehouse.build_full_from_extracts(spark, wh, root)
    query = start_fact_ingest(
        spark, wh, table_path(root, "crm_sales_delta_lines"), wh.path("checkpoints", "fact_ingest")
    )
    query.awaitTermination()
    return wh.fact(spark)


# The ingested fact equals the incremental build's fact.
STREAM_SALES_DELTA_INGEST_SQL = warehouse.BUILD_WAREHOUSE_INCREMENTAL_SQL
