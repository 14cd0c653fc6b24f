"""Readers for the raw extracts, stored as one Parquet dataset per table.

``root`` is the folder that holds ``<table>.parquet``; every reader applies
the declared schema so a changed source type fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import BRONZE_DDL, DELTA_LINES_DDL, LINE_CHANGES_DDL

# Logical source names and the tables they hold.
SOURCES = {
    "raw_crm": ("crm_cust_info", "crm_prd_info", "crm_sales_details"),
    "raw_erp": ("erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"),
}


# Ending of the table name of an extract's next delivery.
NEXT = "_next"

_FEEDS = {"crm_sales_delta_lines": DELTA_LINES_DDL, "crm_sales_resent_lines": DELTA_LINES_DDL, "crm_sales_line_changes": LINE_CHANGES_DDL}


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one raw extract or feed with its declared schema; a next delivery has its extract's schema."""
    ddl = _FEEDS.get(table) or BRONZE_DDL[table.removesuffix(NEXT)]
    return spark.read.schema(ddl).parquet(table_path(root, table))


def source_scan(spark: SparkSession, root: str, source: str, table: str) -> DataFrame:
    """Scan a table by its logical source name (``raw_crm`` or ``raw_erp``)."""
    if table not in SOURCES.get(source, ()):
        raise KeyError(f"{source}.{table} is not a declared source table")
    return read_extract(spark, root, table)


def read_by_source(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All declared source tables, keyed by table name."""
    return {table: source_scan(spark, root, source, table) for source, tables in SOURCES.items() for table in tables}
