"""Apply the source's feed of inserted, updated and deleted order lines to the stored fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import deltas, marts, staging, warehouse
from starmart.plans.order_feeds import LINE_CHANGES
from starmart.schemas import FACT_COLUMNS, LINE_CHANGES_DDL
from starmart.sources import storage
from starmart.sources.tables import read_extract


def apply_order_line_changes(spark: SparkSession, wh: warehouse.Warehouse, changes: DataFrame) -> list[object]:
    """Give every order that new changes name the lines that remain of it; return the rewritten months.

    Changes applied by an earlier run are skipped. Each order is built from
    all its changes, old and new, so they may arrive late, repeated or out of
    order. An order that a delta file has sent since keeps the file's lines.
    """
    seen = warehouse.state(spark, wh, "line_changes")
    unseen = changes.dropDuplicates(["change_seq"]).join(seen.select("change_seq"), "change_seq", "left_anti")
    staged = storage.stage_rows(unseen, wh.scratch, "line_changes")
    new = spark.read.schema(LINE_CHANGES_DDL).parquet(staged)
    try:
        if new.isEmpty():
            return []
        months, stamp = warehouse.apply_feed(spark, wh, new, "line_changes", new, "changed_at", LINE_CHANGES)
        warehouse.record_high_water_mark(spark, wh, stamp)
        return months
    finally:
        storage.remove_staging(spark, staged)


def apply_both_feeds(spark: SparkSession, wh: warehouse.Warehouse, delta_lines: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored fact after both feeds; of an order that both name, the later word counts."""
    warehouse.apply_delta_files(spark, wh, delta_lines)
    apply_order_line_changes(spark, wh, changes)
    return wh.fact(spark)


def run_apply_order_line_changes(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse.job_warehouse(spark, "order_line_changes", root)
    if not storage.is_table(spark, wh.path("gold", "fact_sales")):
        warehouse.build_full_from_extracts(spark, wh, root)
    apply_order_line_changes(spark, wh, read_extract(spark, root, "crm_sales_line_changes"))
    return wh.fact(spark)


def run_supersede_line_feed(spark: SparkSession, root: str) -> DataFrame:
    """The fact after all delta files, orders sent again in full included, and all line changes."""
    wh = warehouse.job_warehouse(spark, "supersede_line_feed", root)
    if not storage.is_table(spark, wh.path("gold", "fact_sales")):
        warehouse.build_full_from_extracts(spark, wh, root)
    lines = read_extract(spark, root, "crm_sales_delta_lines").unionByName(read_extract(spark, root, "crm_sales_resent_lines"))
    return apply_both_feeds(spark, wh, lines, read_extract(spark, root, "crm_sales_line_changes"))


# ------------------------------------------------------- equivalent SQL (DuckDB)

_CHANGED_CTES = f"""
changes AS (SELECT DISTINCT ON (change_seq) * FROM crm_sales_line_changes),
remaining AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sls_ord_num, sls_line_no ORDER BY change_seq DESC) AS rn FROM changes) c
  WHERE rn = 1 AND op <> 'D' AND NOT EXISTS (
    SELECT 1 FROM changes d
    WHERE d.sls_ord_num = c.sls_ord_num AND d.op = 'D' AND d.sls_line_no IS NULL AND d.change_seq > c.change_seq)),
changed_lines AS ({staging.stage_sales_sql("remaining", "changed_at")}),
changed_star AS ({marts.star_select_sql("changed_lines")})
"""

APPLY_ORDER_LINE_CHANGES_SQL = marts.STAR_CTES + "," + _CHANGED_CTES + f""",
result AS (
  SELECT * FROM star WHERE order_number IS NULL OR order_number NOT IN (SELECT sls_ord_num FROM changes)
  UNION ALL SELECT * FROM changed_star)
SELECT {", ".join(FACT_COLUMNS)} FROM result
"""

_ALL_FILES = "(SELECT * FROM crm_sales_delta_lines UNION ALL SELECT * FROM crm_sales_resent_lines)"

SUPERSEDE_LINE_FEED_SQL = marts.STAR_CTES + "," + deltas.PARSED_LINES_BODY.replace("crm_sales_delta_lines", _ALL_FILES) + "," + _CHANGED_CTES + f""",
accepted_lines AS (SELECT * FROM parsed WHERE accepted),
last_words AS (
  SELECT sls_ord_num, arg_max(feed, (said_at, feed)) AS feed FROM (
    SELECT sls_ord_num, delivered_at AS said_at, 1 AS feed FROM accepted_lines
    UNION ALL SELECT sls_ord_num, changed_at, 2 FROM changes)
  GROUP BY 1),
latest AS (
  SELECT * FROM (SELECT *, rank() OVER (PARTITION BY sls_ord_num ORDER BY delivered_at DESC, file_name DESC) AS place FROM accepted_lines)
  WHERE place = 1),
delta_staged AS ({staging.stage_sales_sql("latest", "delivered_at")}),
delta_star AS ({marts.star_select_sql("delta_staged")}),
said AS (SELECT *, 0 AS feed FROM star UNION ALL SELECT *, 1 FROM delta_star UNION ALL SELECT *, 2 FROM changed_star)
SELECT {", ".join("s." + c for c in FACT_COLUMNS)}
FROM said s LEFT JOIN last_words w ON w.sls_ord_num IS NOT DISTINCT FROM s.order_number
WHERE s.feed = coalesce(w.feed, 0)
"""
