"""Reports over the raw sales delta files.

All of them start from the line parser, so acceptance rules are the same
everywhere. Files are grouped by name with partial aggregation; a re-sent
order's deliveries are compared through an order-independent fingerprint of
each file's lines, so no order's lines are ever collected into one list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_yyyymmdd
from starmart.session import work_folder
from starmart.sources import delta_files
from starmart.sources.delta_files import SALES_COLUMNS


def parse_sales_delta_lines(lines: DataFrame, quarantine_path: str | None = None, max_rejects: int = 0) -> DataFrame:
    """Parse delta lines; store rejects in the quarantine; enforce the reject limit."""
    delta_files.enforce_reject_limit(lines, max_rejects)
    if quarantine_path:
        delta_files.write_quarantine(lines, quarantine_path)
    return delta_files.parse_delta_lines(lines)


def delta_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: data lines, accepted and rejected lines by reason, distinct orders."""
    parsed = delta_files.parse_delta_lines(lines, keep_source=True)
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(F.col("reason") == delta_files.REASON_FIELD_COUNT).alias("rejected_field_count"),
        F.count_if(F.col("reason") == delta_files.REASON_BAD_NUMBER).alias("rejected_bad_number"),
        F.count_distinct(F.when(F.col("accepted"), F.col("sls_ord_num"))).alias("orders"),
    )
    files = lines.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    return files.join(per_file, "file_name", "left").select(
        "file_name",
        "delivered_at",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
          for c in ("data_lines", "accepted", "rejected_field_count", "rejected_bad_number", "orders")],
    )


def late_lines_by_lag(lines: DataFrame) -> DataFrame:
    """Histogram of days between order date and delivery of accepted lines."""
    accepted = delta_files.accepted_lines(lines)
    lag = F.datediff(F.to_date("delivered_at"), parse_yyyymmdd("sls_order_dt"))
    return accepted.groupBy(lag.cast("int").alias("lag_days")).agg(F.count(F.lit(1)).alias("lines"))


def line_fingerprint(cols: list[str]) -> tuple[Column, Column]:
    """Two independent 31-bit hashes of a line's values (NULLs distinguished)."""
    text = F.to_json(F.struct(*[F.col(c) for c in cols]))
    return F.pmod(F.xxhash64(text), F.lit(2147483647)), F.pmod(F.hash(text).cast("bigint"), F.lit(2147483647))


def resent_orders_report(lines: DataFrame) -> DataFrame:
    """Orders delivered in two or more files, and whether every delivery was the same.

    Each (order, file) group is summarized by its line count and the sums of
    two independent line hashes: equal multisets give equal summaries, and
    different ones collide with negligible probability.
    """
    accepted = delta_files.accepted_lines(lines).where(F.col("sls_ord_num").isNotNull())
    h1, h2 = line_fingerprint(SALES_COLUMNS)
    per_file = accepted.groupBy("sls_ord_num", "file_name").agg(
        F.max("delivered_at").alias("delivered_at"),
        F.struct(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")).alias("_print"),
    )
    return (
        per_file.groupBy("sls_ord_num")
        .agg(
            F.count(F.lit(1)).alias("files"),
            (F.count_distinct("_print") == 1).alias("identical"),
            F.min("delivered_at").alias("first_delivered"),
            F.max("delivered_at").alias("last_delivered"),
        )
        .where(F.col("files") >= 2)
    )


def incremental_filter(lines: DataFrame, mark: str | None) -> DataFrame:
    """Accepted lines delivered strictly after the high-water ``mark`` (None selects all)."""
    accepted = delta_files.accepted_lines(lines)
    if mark is not None:
        accepted = accepted.where(F.col("delivered_at") > F.lit(mark).cast("timestamp_ntz"))
    return accepted.select("file_name", "line_no", "delivered_at", "sls_ord_num")


# The mark the registered filter run uses: mid-way through the delivered files.
SAMPLE_MARK = "2025-01-15 00:00:00"


def run_parse_sales_delta_lines(spark: SparkSession, root: str) -> DataFrame:
    quarantine = f"{work_folder(spark, 'parse_sales_delta_lines', root)}/quarantine"
    return parse_sales_delta_lines(delta_files.read_delta_lines(spark, root), quarantine)


def run_delta_file_summary(spark: SparkSession, root: str) -> DataFrame:
    return delta_file_summary(delta_files.read_delta_lines(spark, root))


def run_late_lines_by_lag(spark: SparkSession, root: str) -> DataFrame:
    return late_lines_by_lag(delta_files.read_delta_lines(spark, root))


def run_resent_orders_report(spark: SparkSession, root: str) -> DataFrame:
    return resent_orders_report(delta_files.read_delta_lines(spark, root))


def run_incremental_filter(spark: SparkSession, root: str) -> DataFrame:
    return incremental_filter(delta_files.read_delta_lines(spark, root), SAMPLE_MARK)


# ------------------------------------------------------- equivalent SQL (DuckDB)


def _num_ok(i: int, t: str) -> str:
    return f"(f[{i}] = '' OR (regexp_full_match(f[{i}], '[+-]?[0-9]+') AND try_cast(f[{i}] AS {t}) IS NOT NULL))"


_NUMERIC = [(3, "BIGINT"), (4, "INTEGER"), (5, "INTEGER"), (6, "INTEGER"), (7, "INTEGER"), (8, "INTEGER"), (9, "INTEGER")]

PARSED_LINES_BODY = f"""
l AS (
  SELECT file_name, line_no, delivered_at,
         CASE WHEN suffix(line, chr(13)) THEN substring(line, 1, length(line) - 1) ELSE line END AS t
  FROM crm_sales_delta_lines WHERE line_no <> 1),
s AS (SELECT *, string_split(t, ',') AS f FROM l),
v AS (SELECT *, CASE WHEN len(f) <> 9 THEN 'field_count'
                     WHEN NOT ({' AND '.join(_num_ok(i, t) for i, t in _NUMERIC)}) THEN 'bad_number' END AS reason
      FROM s),
parsed AS (
  SELECT file_name, line_no, reason IS NULL AS accepted, reason,
         CASE WHEN reason IS NULL THEN nullif(f[1], '') END AS sls_ord_num,
         CASE WHEN reason IS NULL THEN nullif(f[2], '') END AS sls_prd_key,
         CASE WHEN reason IS NULL THEN CAST(nullif(f[3], '') AS BIGINT) END AS sls_cust_id,
         CASE WHEN reason IS NULL THEN CAST(nullif(f[4], '') AS INTEGER) END AS sls_order_dt,
         CASE WHEN reason IS NULL THEN CAST(nullif(f[5], '') AS INTEGER) END AS sls_ship_dt,
         CASE WHEN reason IS NULL THEN CAST(nullif(f[6], '') AS INTEGER) END AS sls_due_dt,
         CASE WHEN reason IS NULL THEN CAST(nullif(f[7], '') AS INTEGER) END AS sls_sales,
         CASE WHEN reason IS NULL THEN CAST(nullif(f[8], '') AS INTEGER) END AS sls_quantity,
         CASE WHEN reason IS NULL THEN CAST(nullif(f[9], '') AS INTEGER) END AS sls_price,
         delivered_at
  FROM v)
"""

PARSED_LINES_CTE = "WITH " + PARSED_LINES_BODY.lstrip()

PARSE_SALES_DELTA_LINES_SQL = PARSED_LINES_CTE + """
SELECT file_name, line_no, accepted, reason, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt,
       sls_due_dt, sls_sales, sls_quantity, sls_price
FROM parsed
"""

DELTA_FILE_SUMMARY_SQL = PARSED_LINES_CTE + """
, files AS (SELECT file_name, max(delivered_at) AS delivered_at FROM crm_sales_delta_lines GROUP BY 1)
SELECT files.file_name, files.delivered_at, count(p.line_no) AS data_lines,
       count(*) FILTER (WHERE p.accepted) AS accepted,
       count(*) FILTER (WHERE p.reason = 'field_count') AS rejected_field_count,
       count(*) FILTER (WHERE p.reason = 'bad_number') AS rejected_bad_number,
       count(DISTINCT CASE WHEN p.accepted THEN p.sls_ord_num END) AS orders
FROM files LEFT JOIN parsed p ON p.file_name = files.file_name
GROUP BY 1, 2
"""

LATE_LINES_BY_LAG_SQL = PARSED_LINES_CTE + """
SELECT CAST(CAST(delivered_at AS DATE) - CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
         THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS INTEGER) AS lag_days,
       count(*) AS lines
FROM parsed WHERE accepted GROUP BY 1
"""

RESENT_ORDERS_REPORT_SQL = PARSED_LINES_CTE + """
, a AS (SELECT * FROM parsed WHERE accepted AND sls_ord_num IS NOT NULL),
per_file AS (
  SELECT sls_ord_num, file_name, max(delivered_at) AS delivered_at,
         list_sort(list(coalesce(sls_prd_key, '~') || '|' || coalesce(CAST(sls_cust_id AS VARCHAR), '~') || '|' ||
                        coalesce(CAST(sls_order_dt AS VARCHAR), '~') || '|' || coalesce(CAST(sls_ship_dt AS VARCHAR), '~')
                        || '|' || coalesce(CAST(sls_due_dt AS VARCHAR), '~') || '|' ||
                        coalesce(CAST(sls_sales AS VARCHAR), '~') || '|' || coalesce(CAST(sls_quantity AS VARCHAR), '~')
                        || '|' || coalesce(CAST(sls_price AS VARCHAR), '~'))) AS content
  FROM a GROUP BY 1, 2)
SELECT sls_ord_num, count(*) AS files, count(DISTINCT content) = 1 AS identical,
       min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered
FROM per_file GROUP BY 1 HAVING count(*) >= 2
"""

INCREMENTAL_FILTER_SQL = PARSED_LINES_CTE + """
SELECT file_name, line_no, delivered_at, sls_ord_num FROM parsed
WHERE accepted AND delivered_at > TIMESTAMP '2025-01-15 00:00:00'
"""
