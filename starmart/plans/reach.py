"""How many different customers bought, at every level of calendar, country and category.

Monthly counts cannot be added up, because the same customer buys in several
months. Monthly sketches can: each level merges the sketches below it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import UNKNOWN_KEY
from starmart.operators import incremental
from starmart.operators.sketches import HLL_LG_K
from starmart.plans import warehouse
from starmart.plans.marts import STAR_CTES, Star
from starmart.sources import storage
from starmart.sources.storage import MONTH_COLUMN

SUMMARY = ["country", "category", "customers", "revenue"]


def monthly_reach(lines: DataFrame) -> DataFrame:
    """A customer sketch and the revenue of each order month, country and category; unknown customers and undated lines do not count."""
    known = lines.where((F.col("customer_key") != UNKNOWN_KEY) & F.col(MONTH_COLUMN).isNotNull())
    return known.groupBy(MONTH_COLUMN, "country", "category").agg(
        F.hll_sketch_agg("customer_key", HLL_LG_K).alias("customers"), F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("revenue")
    )


def refresh_months(spark: SparkSession, lines: DataFrame, path: str, scratch: str, months: Sequence[object] | None = None) -> None:
    """Store the monthly summaries at ``path``, or renew those of ``months`` alone.

    With ``lines`` stored by order month, only the folders of those months are
    read. A month that has no lines any more leaves the summaries.
    """
    if months is None:
        storage.staged_replace(spark, monthly_reach(lines), path, scratch, [MONTH_COLUMN])
        return
    storage.finish_replacements(spark, path)
    staged = storage.stage_table(monthly_reach(incremental.in_months(lines, months)), scratch, "reach", [MONTH_COLUMN], [])
    storage.replace_partitions(spark, staged, path, [(m,) for m in months], [MONTH_COLUMN])
    storage.remove_staging(spark, staged)


def reach_by_level(summaries: DataFrame) -> DataFrame:
    """Estimated distinct customers and exact revenue per month, quarter, year and in all, by country and category with totals.

    Totals have ``all_countries`` or ``all_categories`` set. Estimates are exact
    for small groups and within about 1 % for large ones.
    """
    month = F.col(MONTH_COLUMN)
    starts = {"month": month, "quarter": F.trunc(month, "quarter"), "year": F.trunc(month, "year"), "all": F.lit(None).cast("date")}
    periods = F.array(*[F.struct(F.lit(level).alias("period_level"), start.alias("period_start")) for level, start in starts.items()])
    period = ["period_level", "period_start"]
    rows = summaries.select(F.inline(periods), *SUMMARY)
    totals = [[*period, *rest] for rest in (["country", "category"], ["country"], ["category"], [])]
    merged = rows.groupingSets([[F.col(c) for c in s] for s in totals], *period, "country", "category").agg(
        (F.grouping("country") == 1).alias("all_countries"), (F.grouping("category") == 1).alias("all_categories"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"), F.sum("revenue").cast("bigint").alias("revenue"),
    )
    return merged.select(*period, "all_countries", "country", "all_categories", "category", "customers", "revenue")


def run_customer_reach_by_level(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse.job_warehouse(spark, "customer_reach", root)
    path = wh.path("reports", "monthly_reach")
    lines = Star.for_extracts(spark, root).star(product_attrs=["category"], customer_attrs=["country"])
    refresh_months(spark, storage.with_month(lines, "order_date"), path, wh.scratch)
    return reach_by_level(spark.read.parquet(path))


# The same report with exact counts (DuckDB).
EXACT_CUSTOMER_REACH_SQL = STAR_CTES + """,
known AS (
  SELECT order_date, customer_key, sales_amount, c_country AS country, CASE WHEN p_hit THEN p_category ELSE 'n/a' END AS category
  FROM star WHERE c_hit AND order_date IS NOT NULL),
periods AS (
  SELECT *, 'all' AS period_level, CAST(NULL AS DATE) AS period_start FROM known
  UNION ALL SELECT known.*, level, CAST(date_trunc(level, order_date) AS DATE) FROM known, (VALUES ('month'), ('quarter'), ('year')) levels(level))
SELECT period_level, period_start, grouping(country) = 1 AS all_countries, country, grouping(category) = 1 AS all_categories, category,
       count(DISTINCT customer_key) AS customers, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM periods
GROUP BY GROUPING SETS ((period_level, period_start, country, category), (period_level, period_start, country),
                        (period_level, period_start, category), (period_level, period_start))
"""
