"""Comma-separated extract files.

Extracts bind columns by position after one header line; quotes are
ordinary characters and empty fields are NULL. Lines that do not fit the
declared schema are counted through a corrupt-record column and skipped; a
load fails when more than ``max_errors`` lines are bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.schemas import struct

CORRUPT_COLUMN = "_corrupt_record"


def read_csv_extract(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a CSV extract with its declared schema plus a corrupt-record column."""
    schema = struct(ddl)
    with_corrupt = StructType([*schema.fields, StructField(CORRUPT_COLUMN, StringType(), True)])
    return (
        spark.read.schema(with_corrupt)
        .options(
            header=True,
            sep=",",
            quote="",
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=CORRUPT_COLUMN,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            dateFormat="yyyy-MM-dd",
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSS]",
        )
        .csv(path)
    )


def bad_row_count() -> Column:
    return F.count_if(F.col(CORRUPT_COLUMN).isNotNull()).alias("bad_rows")


def good_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)


def csv_bulk_load(spark: SparkSession, path: str, ddl: str, staging_path: str, max_errors: int = 0) -> DataFrame:
    """Load a CSV extract, failing when more than ``max_errors`` lines are bad.

    The file is parsed once into ``staging_path`` (a folder the caller owns
    and removes), with the corrupt-record column, so every line is parsed in
    full and the bad-line count is a scan of stored rows. Returns the good
    rows read from the staging folder.
    """
    read_csv_extract(spark, path, ddl).write.mode("overwrite").parquet(staging_path)
    parsed = spark.read.parquet(staging_path)
    bad = parsed.agg(bad_row_count()).first()["bad_rows"]
    if bad > max_errors:
        raise ValueError(f"{path}: {bad} bad lines (at most {max_errors} allowed)")
    return good_rows(parsed)


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write a table as a CSV extract: header line, no quoting, padding kept."""
    (
        df.write.mode("overwrite")
        .options(
            header=True, sep=",", quote="", nullValue="", emptyValue="",
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
            dateFormat="yyyy-MM-dd", timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
        )
        .csv(path)
    )
