"""Parser for the raw daily sales delta files.

Each file arrives as rows of (file_name, line_no, line, delivered_at). Line 1
is a header. Every other line is split on commas with no quoting; a line is
accepted when it has exactly nine fields and every numeric field is empty or
an optionally signed decimal integer in range. Everything is column
expressions, so parsing runs in whole-stage codegen with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import read_extract

# The columns of a delta line, in file order, with their types.
DELTA_FIELDS = [
    ("sls_ord_num", "string"),
    ("sls_prd_key", "string"),
    ("sls_cust_id", "bigint"),
    ("sls_order_dt", "int"),
    ("sls_ship_dt", "int"),
    ("sls_due_dt", "int"),
    ("sls_sales", "int"),
    ("sls_quantity", "int"),
    ("sls_price", "int"),
]

SALES_COLUMNS = [name for name, _ in DELTA_FIELDS]

# A decimal integer with an optional sign and nothing else (\z: true end of text).
_INTEGER = r"^[+-]?[0-9]+\z"

REASON_FIELD_COUNT = "field_count"
REASON_BAD_NUMBER = "bad_number"


def _strip_one_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add the split fields, field count and per-field validity to every line."""
    text = _strip_one_cr(F.col("line"))
    # A generated column is computed once per line; a projected one would be
    # copied into every expression that uses it.
    df = lines.select("*", F.explode(F.array(F.split(text, ",", -1))).alias("_f")).withColumn("_n", F.size("_f"))
    typed: list[Column] = []
    valid: list[Column] = []
    for i, (name, dtype) in enumerate(DELTA_FIELDS):
        raw = F.get(F.col("_f"), i)
        value = F.when(raw != "", raw)
        if dtype == "string":
            typed.append(value.alias(f"_v_{name}"))
            continue
        parsed = F.expr(f"try_cast(get(_f, {i}) AS {dtype})")
        ok = (raw == "") | (raw.rlike(_INTEGER) & parsed.isNotNull())
        typed.append(F.when(raw != "", parsed).alias(f"_v_{name}"))
        valid.append(ok)
    all_valid = valid[0]
    for v in valid[1:]:
        all_valid = all_valid & v
    nine = F.col("_n") == len(DELTA_FIELDS)
    reason = F.when(~nine, F.lit(REASON_FIELD_COUNT)).when(~all_valid, F.lit(REASON_BAD_NUMBER)).alias("reason")
    return df.select(*lines.columns, F.inline(F.array(F.struct(*typed, reason))))


def parse_delta_lines(lines: DataFrame, keep_source: bool = False) -> DataFrame:
    """One row per non-header line: file_name, line_no, accepted, reason and the nine columns.

    Rejected lines carry NULL columns and a reason (``field_count`` or
    ``bad_number``). ``keep_source`` also keeps ``delivered_at`` and the raw
    ``line`` for staging and quarantine.
    """
    df = _with_fields(lines.where(F.col("line_no") != 1))
    accepted = F.col("reason").isNull()
    extra = ["delivered_at", "line"] if keep_source else []
    return df.select(
        "file_name",
        "line_no",
        accepted.alias("accepted"),
        "reason",
        *[F.when(accepted, F.col(f"_v_{name}")).cast(dtype).alias(name) for name, dtype in DELTA_FIELDS],
        *extra,
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines with the nine sales columns, ``delivered_at`` and their position."""
    parsed = parse_delta_lines(lines, keep_source=True)
    return parsed.where("accepted").select("file_name", "line_no", "delivered_at", *SALES_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine rows: the raw text of every rejected line with its reason."""
    parsed = parse_delta_lines(lines, keep_source=True)
    return parsed.where(~F.col("accepted")).select("file_name", "line_no", "delivered_at", "reason", "line")


def file_reject_counts(lines: DataFrame) -> DataFrame:
    return rejected_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected"))


def enforce_reject_limit(lines: DataFrame, max_rejects: int = 0) -> None:
    """Fail when a file has more than ``max_rejects`` rejected lines (0 turns the limit off)."""
    if max_rejects <= 0:
        return
    over = file_reject_counts(lines).where(F.col("rejected") > max_rejects)
    first = over.orderBy("file_name").select("file_name", "rejected").first()
    if first is not None:
        raise ValueError(
            f"delta file {first['file_name']} has {first['rejected']} rejected lines (limit {max_rejects})"
        )


def write_quarantine(lines: DataFrame, path: str) -> None:
    """Store the rejected lines with their reasons, partitioned by file.

    Rewriting a file's quarantine partition makes the step idempotent when a
    file is processed again after a restart.
    """
    (
        rejected_lines(lines)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(path)
    )


def read_delta_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_extract(spark, root, "crm_sales_delta_lines")
