"""Keep every delivered state of each order, so that a past report can be run again as it stood.

The history only grows: the first state of the fact, then the orders of each
delta file as that file sent them. When a state was replaced is not stored but
follows from the order's next state, so nothing written before ever changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans import marts, order_feeds, staging, warehouse
from starmart.schemas import FACT_COLUMNS, GOLD_DDL
from starmart.sources import delta_files, storage

# file_name is NULL in the first state.
HISTORY_DDL = f"{GOLD_DDL['fact_sales']}, file_name STRING"


def _path(wh: warehouse.Warehouse) -> str:
    return wh.path("history", "fact_states")


def _add(spark: SparkSession, wh: warehouse.Warehouse, rows: DataFrame, batch: str) -> None:
    storage.move_staged(spark, storage.stage_rows(rows, wh.scratch, "states"), f"{_path(wh)}/batch={batch}")


def recorded_states(spark: SparkSession, wh: warehouse.Warehouse) -> DataFrame:
    return spark.read.schema(HISTORY_DDL).parquet(_path(wh)).select(*FACT_COLUMNS, "file_name")


def record_deliveries(spark: SparkSession, wh: warehouse.Warehouse, lines: DataFrame) -> None:
    """Add the states that delta files bring; run it before the files are applied to the fact.

    The first call starts the history with the stored fact. Files count as
    wholes: one that the history has is skipped. A call adds all its rows or,
    if it stops, none.
    """
    if not storage.path_exists(spark, f"{_path(wh)}/batch=first"):
        _add(spark, wh, wh.fact(spark).withColumn("file_name", F.lit(None).cast("string")), "first")
    known = recorded_states(spark, wh).select("file_name").distinct()
    new = lines.join(known, "file_name", "left_anti").select(*lines.columns).dropDuplicates(["file_name", "line_no"])
    if new.isEmpty():
        return
    staged = order_feeds.stage_lines(delta_files.accepted_lines(new), "delivered_at", carry=["file_name"])
    states = marts.sales_star(staged, *warehouse.dimension_rows(spark, wh), carry=["file_name"])
    _add(spark, wh, states, uuid.uuid4().hex)


def fact_history(states: DataFrame) -> DataFrame:
    """Every state's fact lines with ``superseded_at``, the time of the order's next state; NULL for the last.

    The window runs over one row per order and file, not over the lines. Lines
    without an order number are one order.
    """
    moment = ["order_number", "dwh_create_date", "file_name"]
    following = Window.partitionBy("order_number").orderBy("dwh_create_date", F.col("file_name").asc_nulls_first())
    spans = states.select(*moment).distinct().withColumn("superseded_at", F.lead("dwh_create_date").over(following))
    replaced = spans.where("superseded_at IS NOT NULL").select(*[F.col(c).alias(f"_{c}") for c in moment], "superseded_at")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in moment]
    return states.join(replaced, same, "left").select(*FACT_COLUMNS, "superseded_at")


def fact_as_of(history: DataFrame, time: str) -> DataFrame:
    """The fact as it stood at ``time``."""
    at = F.lit(time).cast("timestamp_ntz")
    return history.where((F.col("dwh_create_date") <= at) & (F.col("superseded_at").isNull() | (F.col("superseded_at") > at))).select(*FACT_COLUMNS)


def run_keep_fact_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of a warehouse built from the extracts, after all delta files."""
    wh = warehouse.job_warehouse(spark, "keep_fact_history", root)
    if not storage.is_table(spark, wh.path("gold", "fact_sales")):
        warehouse.build_full_from_extracts(spark, wh, root)
    record_deliveries(spark, wh, delta_files.read_delta_lines(spark, root))
    return fact_history(recorded_states(spark, wh))


# Equivalent SQL (DuckDB): each line's stamp also carries its file until the next state of its order is known.
KEEP_FACT_HISTORY_SQL = warehouse.incremental_sql("true").rstrip() + f""",
sent AS ({staging.stage_sales_sql("acc", "{'at': delivered_at, 'file': file_name}")}),
sent_star AS ({marts.star_select_sql("sent")}),
states AS (
  SELECT * REPLACE ({{'at': dwh_create_date, 'file': NULL}} AS dwh_create_date) FROM star UNION ALL SELECT * FROM sent_star),
spans AS (
  SELECT order_number, state, lead(state.at) OVER (PARTITION BY order_number ORDER BY state.at, state.file NULLS FIRST) AS superseded_at
  FROM (SELECT DISTINCT order_number, dwh_create_date AS state FROM states))
SELECT {", ".join("s." + c for c in FACT_COLUMNS if c != "dwh_create_date")}, s.dwh_create_date.at AS dwh_create_date, superseded_at
FROM states s JOIN spans n ON n.order_number IS NOT DISTINCT FROM s.order_number AND n.state IS NOT DISTINCT FROM s.dwh_create_date
"""
