"""One master record for all customer records that belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.codes import NOT_AVAILABLE
from starmart.plans.customers import CUSTOMER_IDENTITY_GROUPS_SQL, run_customer_identity_groups
from starmart.plans.marts import STAR_CTES, Star

TEXTS = ["first_name", "last_name", "marital_status", "gender", "country"]
ATTRIBUTES = [*TEXTS, "birthdate"]


def newest_usable(attribute: str) -> Column:
    """The value from the newest record that has one, then from the greatest customer id, then the smallest value."""
    value = F.col(attribute)
    usable = value.isNotNull()
    if attribute in TEXTS:
        usable = usable & ~value.isin("", NOT_AVAILABLE)
    # The bitwise complement reverses the order of ids and cannot overflow.
    ranked = F.struct(F.col("create_date").isNull(), -F.unix_date("create_date"), F.bitwise_not("customer_id"), value.alias("value"))
    return F.min(F.when(usable, ranked))["value"].alias(attribute)


def single_customer_view(groups: DataFrame, customer_rows: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per identity group: its ids, the best value of each attribute, and the orders and revenue of all its ids.

    ``groups`` names the group of each customer id. Sales are added up per
    order before they meet the groups, so one customer with a large share of
    the lines is reduced before any shuffle on groups. An order that two ids
    of a group share counts once.
    """
    members = groups.groupBy("group_id").agg(F.array_sort(F.collect_set("cst_id")).alias("customer_ids"))
    people = customer_rows.join(groups, F.col("customer_id") == F.col("cst_id")).groupBy("group_id").agg(*[newest_usable(a) for a in ATTRIBUTES])
    per_order = sales.where("sls_cust_id IS NOT NULL").groupBy("sls_cust_id", "sls_ord_num").agg(F.sum("sls_sales").alias("revenue"))
    bought = per_order.join(groups, F.col("sls_cust_id") == F.col("cst_id")).groupBy("group_id").agg(
        F.count_distinct("sls_ord_num").alias("orders"), F.sum("revenue").alias("revenue")
    )
    return members.join(people, "group_id", "left").join(bought, "group_id", "left").select(
        "group_id", "customer_ids", *ATTRIBUTES, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders", "revenue")]
    )


def run_single_customer_view(spark: SparkSession, root: str) -> DataFrame:
    star = Star.for_extracts(spark, root)
    return single_customer_view(run_customer_identity_groups(spark, root), star.customer_rows, star.sales)


def _newest_sql(attribute: str) -> str:
    usable = f"{attribute} IS NOT NULL" + (f" AND {attribute} NOT IN ('', '{NOT_AVAILABLE}')" if attribute in TEXTS else "")
    return f"first({attribute} ORDER BY create_date DESC NULLS LAST, customer_id DESC, {attribute}) FILTER (WHERE {usable}) AS {attribute}"


# Equivalent SQL (DuckDB).
SINGLE_CUSTOMER_VIEW_SQL = STAR_CTES + f""",
groups AS ({CUSTOMER_IDENTITY_GROUPS_SQL}),
members AS (SELECT group_id, list_sort(list(cst_id)) AS customer_ids FROM groups GROUP BY 1),
people AS (
  SELECT group_id, {", ".join(map(_newest_sql, ATTRIBUTES))}
  FROM customer_rows JOIN groups ON customer_id = cst_id GROUP BY 1),
bought AS (
  SELECT group_id, count(DISTINCT sls_ord_num) AS orders, CAST(sum(sls_sales) AS BIGINT) AS revenue
  FROM stage_sales JOIN groups ON sls_cust_id = cst_id GROUP BY 1)
SELECT m.group_id, customer_ids, {", ".join(ATTRIBUTES)}, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
FROM members m LEFT JOIN people USING (group_id) LEFT JOIN bought USING (group_id)
"""
