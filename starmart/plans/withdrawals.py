"""Take the delta files of a faulty delivery day back out of the stored fact."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import incremental
from starmart.plans import marts, order_feeds, staging, warehouse
from starmart.schemas import FACT_COLUMNS
from starmart.sources import storage
from starmart.sources.delta_files import read_delta_lines


def withdraw_delivery(spark: SparkSession, wh: warehouse.Warehouse, base: DataFrame, day: str) -> list[object]:
    """Make the fact what it would be had the files of ``day`` never come; return the rewritten months.

    Each order that these files named gets the lines that the feeds last sent
    otherwise, or those of the staged extract ``base``, or none. The files are
    noted as withdrawn first, so no later run applies them, nor parts of them
    that arrive late. A run that stopped half-way is completed by running it
    again; days that were withdrawn before or had no files change nothing.
    """
    delivered = warehouse.delivered_lines(spark, wh)
    of_day = delivered.where(F.to_date("delivered_at") == F.lit(day).cast("date"))
    files = warehouse.standing_lines(spark, wh, of_day).select("file_name", F.lit(_dt.datetime.now()).cast("timestamp_ntz").alias("withdrawn_at")).distinct()
    files.write.mode("append").parquet(wh.path("state", "withdrawn_files"))

    staged = storage.stage_rows(of_day.where("accepted").select(*order_feeds.ORDER).distinct(), wh.scratch, "withdrawn_orders")
    orders = spark.read.parquet(staged)
    of_orders = lambda rows, how="left_semi": incremental.rows_of_keys(rows, orders, order_feeds.ORDER, how)
    standing = of_orders(warehouse.standing_lines(spark, wh, delivered.where("accepted")))
    changes = of_orders(warehouse.state(spark, wh, "line_changes"))
    entries = order_feeds.ledger_entries(standing, "delivered_at", order_feeds.DELTA_FILES).unionByName(
        order_feeds.ledger_entries(changes, "changed_at", order_feeds.LINE_CHANGES)
    )
    lines = order_feeds.decided_lines(entries, standing, changes).unionByName(
        incremental.rows_of_keys(incremental.few_rows_of_keys(base, orders, order_feeds.ORDER), entries, order_feeds.ORDER, "left_anti")
    )
    months = incremental.merge_into_month_table(
        spark, wh.path("gold", "fact_sales"), marts.fact_sales(lines, *warehouse.dimension_rows(spark, wh)), warehouse.FACT_KEYS, FACT_COLUMNS,
        wh.scratch, removals=orders.select(F.col("sls_ord_num").alias("order_number")), cluster_by=warehouse.FACT_CLUSTER, change_log=wh.change_log,
    )
    ledger = of_orders(warehouse.state(spark, wh, "order_ledger"), "left_anti").unionByName(entries)
    storage.staged_replace(spark, ledger, wh.path("state", "order_ledger"), wh.scratch)
    storage.remove_staging(spark, staged)
    warehouse.record_high_water_mark(spark, wh)
    return months


# The delivery day that the registered run withdraws.
FAULTY_DAY = "2025-01-02"


def run_withdraw_bad_delivery(spark: SparkSession, root: str) -> DataFrame:
    """A warehouse that has applied all delta files, after one delivery day is withdrawn."""
    wh = warehouse.job_warehouse(spark, "withdraw_bad_delivery", root)
    warehouse.build_full_from_extracts(spark, wh, root)
    warehouse.apply_delta_files(spark, wh, read_delta_lines(spark, root))
    withdraw_delivery(spark, wh, staging.run_stage_sales(spark, root), FAULTY_DAY)
    return wh.fact(spark)


# Equivalent SQL (DuckDB): the incremental build without the files of that day.
WITHDRAW_BAD_DELIVERY_SQL = (
    warehouse.incremental_sql(f"CAST(delivered_at AS DATE) IS DISTINCT FROM DATE '{FAULTY_DAY}'") + warehouse.FACT_SELECT
)
