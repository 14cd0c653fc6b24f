"""Business reports over the star schema and the silver sales lines.

Every report is a declarative plan: partial (map-side) aggregation before
each shuffle, no collect, and scalar totals as scalar subqueries. Reports
over the star reuse ``marts.sales_star``, so a line is counted exactly as
often as it appears in the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start, whole_years_between
from starmart.functions.keys import UNKNOWN_KEY, join_key
from starmart.plans import marts, staging
from starmart.plans.marts import STAGED_CTES, STAR_CTES, Star
from starmart.sources.tables import read_extract


def _bigint_sum(c: str | Column) -> Column:
    return F.sum(c).cast("bigint")


# ---------------------------------------------------------------- star reports


def revenue_margin_by_year_category(star: DataFrame) -> DataFrame:
    """Revenue and margin per order year and category, at the cost in force.

    ``star`` carries ``category`` and ``cost`` of the matched product version.
    """
    return star.groupBy(F.year("order_date").alias("order_year"), F.col("category")).agg(
        _bigint_sum("sales_amount").alias("revenue"),
        _bigint_sum(F.col("sales_amount") - F.col("quantity") * F.col("cost")).alias("margin"),
        F.count(F.lit(1)).alias("lines"),
    )


def revenue_by_month_country(star: DataFrame) -> DataFrame:
    return star.groupBy(month_start("order_date").alias("order_month"), F.col("country")).agg(
        _bigint_sum("sales_amount").alias("revenue"),
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_products_by_category(star: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue per category.

    Revenue is aggregated first, so the ranking window only sees one row per
    (category, product); Spark limits each window partition to ``k`` rows
    before the shuffle.
    """
    revenue = (
        star.where(F.col("product_key") != UNKNOWN_KEY)
        .groupBy("category", "product_number")
        .agg(F.coalesce(_bigint_sum("sales_amount"), F.lit(0).cast("bigint")).alias("revenue"))
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_number").asc_nulls_first())
    return (
        revenue.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int").alias("rank"), "product_number", "revenue")
    )


def unknown_member_share_by_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("customer_key") == UNKNOWN_KEY).alias("unknown_customer"),
        F.count_if(F.col("product_key") == UNKNOWN_KEY).alias("unknown_product"),
    )


def category_mix_by_gender(star: DataFrame) -> DataFrame:
    return star.groupBy("gender", "category").agg(
        _bigint_sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


# Upper bounds (exclusive) of the age bands; the last band is open.
AGE_BANDS = [(20, "<20"), (30, "20-29"), (40, "30-39"), (50, "40-49"), (60, "50-59"), (70, "60-69")]


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull() | (age < 0), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit("70+"))


def sales_by_age_band(star: DataFrame) -> DataFrame:
    """Revenue, lines and distinct known customers by age on the order date."""
    age = whole_years_between("birthdate", "order_date")
    known = F.when(F.col("customer_key") != UNKNOWN_KEY, F.col("customer_key"))
    return star.groupBy(age_band(age).alias("age_band")).agg(
        _bigint_sum("sales_amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(known).alias("customers"),
    )


# ----------------------------------------------------------- silver reports


def customer_lifetime_value(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("sls_cust_id").isNotNull())
        .groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(
            F.min("sls_order_dt").alias("first_order"),
            F.max("sls_order_dt").alias("last_order"),
            F.count_distinct("sls_ord_num").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            _bigint_sum("sls_sales").alias("revenue"),
        )
    )


def customers_without_sales(customers: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Staged customers whose id appears on no order line (an anti join).

    Buyer ids are made distinct first, a map-side aggregate, so a customer
    holding a large share of all lines crosses the shuffle once per task.
    """
    buyers = raw_sales.select(F.col("sls_cust_id").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    return customers.join(buyers, customers["cst_id"] == buyers["_id"], "left_anti").select(
        "cst_id", "cst_key", "cst_create_date"
    )


def shipping_delay_stats(sales: DataFrame) -> DataFrame:
    delay = F.datediff("sls_ship_dt", "sls_order_dt")
    return (
        sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
        .withColumn("_delay", delay)
        .groupBy(F.year("sls_order_dt").alias("order_year"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("_delay").cast("double").alias("avg_delay"),
            F.min("_delay").cast("int").alias("min_delay"),
            F.max("_delay").cast("int").alias("max_delay"),
            F.count_if(F.col("_delay") < 0).alias("negative_delay"),
            F.count_if(F.col("sls_due_dt") < F.col("sls_ship_dt")).alias("shipped_after_due"),
        )
    )


def repeat_customers_by_year(sales: DataFrame) -> DataFrame:
    per_customer = (
        sales.where(
            F.col("sls_cust_id").isNotNull() & F.col("sls_ord_num").isNotNull() & F.col("sls_order_dt").isNotNull()
        )
        .groupBy(F.year("sls_order_dt").alias("order_year"), "sls_cust_id")
        .agg(F.count_distinct("sls_ord_num").alias("_orders"))
    )
    return (
        per_customer.groupBy("order_year")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_orders") >= 2).alias("repeat_customers"))
        .withColumn("repeat_share", (F.col("repeat_customers") / F.col("customers")).cast("double"))
    )


def new_customers_by_month(sales: DataFrame) -> DataFrame:
    """Customers by the month of their first order, with first-month revenue.

    Two aggregations and no join: revenue per (customer, month), then the
    earliest month per customer with its revenue taken by ``min(struct)``.
    """
    monthly = (
        sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
        .groupBy("sls_cust_id", month_start("sls_order_dt").alias("month"))
        .agg(_bigint_sum("sls_sales").alias("revenue"))
    )
    first = monthly.groupBy("sls_cust_id").agg(F.min(F.struct("month", "revenue")).alias("_first"))
    return first.groupBy(F.col("_first.month").alias("first_month")).agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.coalesce(_bigint_sum("_first.revenue"), F.lit(0).cast("bigint")).alias("first_month_revenue"),
    )


def top_customers_share(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue and their share of all revenue.

    The overall total is a scalar subquery; the top-k is a per-partition
    top-k merged once (no global sort of all customers).
    """
    total = sales.select(F.sum("sls_sales").cast("double")).scalar()
    per_customer = (
        sales.where(F.col("sls_cust_id").isNotNull())
        .groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(_bigint_sum("sls_sales").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )
    top = per_customer.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "revenue",
        "lines",
        (F.col("revenue") / total).alias("share"),
    )


def cost_change_margin_impact(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Margin at the cost in force versus at the current cost, per multi-version product.

    The current cost is that of the product's last version in history order
    (start date, then id, NULLs first), taken with ``max(struct)``.
    """
    versions = products.withColumn("_key", join_key("prd_key"))
    current = (
        versions.groupBy("_key")
        .agg(
            F.count(F.lit(1)).alias("_versions"),
            F.max(
                F.struct(
                    "prd_start_dt", "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line"
                )
            ).alias("_last"),
        )
        .where(F.col("_versions") >= 2)
        .select(F.col("_key").alias("product_number"), F.col("_last.prd_cost").alias("_current_cost"))
    )
    pairs = (
        sales.withColumn("_skey", join_key("sls_prd_key"))
        .join(
            versions.select("_key", "prd_start_dt", "prd_end_dt", "prd_cost"),
            (F.col("_skey") == F.col("_key"))
            & (F.col("sls_order_dt") >= F.col("prd_start_dt"))
            & (F.col("sls_order_dt") <= F.coalesce(F.col("prd_end_dt"), F.lit("9999-12-31").cast("date"))),
            "inner",
        )
        .select(F.col("_key").alias("product_number"), "sls_sales", "sls_quantity", "prd_cost")
    )
    return (
        pairs.join(current, "product_number", "inner")
        .groupBy("product_number")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _bigint_sum(F.col("sls_sales") - F.col("sls_quantity") * F.col("prd_cost")).alias("margin_in_force"),
            _bigint_sum(F.col("sls_sales") - F.col("sls_quantity") * F.col("_current_cost")).alias("margin_current"),
        )
    )


def order_size_distribution(sales: DataFrame) -> DataFrame:
    orders = (
        sales.where(F.col("sls_ord_num").isNotNull())
        .groupBy("sls_ord_num")
        .agg(F.count(F.lit(1)).alias("lines_per_order"), _bigint_sum("sls_sales").alias("_revenue"))
    )
    return orders.groupBy("lines_per_order").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(_bigint_sum("_revenue"), F.lit(0).cast("bigint")).alias("revenue"),
    )


# ------------------------------------------------------------------ runners


def run_revenue_margin_by_year_category(spark: SparkSession, root: str) -> DataFrame:
    return revenue_margin_by_year_category(Star.for_extracts(spark, root).star(product_attrs=["category", "cost"]))


def run_revenue_by_month_country(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_month_country(Star.for_extracts(spark, root).star(customer_attrs=["country"]))


def run_top_products_by_category(spark: SparkSession, root: str) -> DataFrame:
    return top_products_by_category(Star.for_extracts(spark, root).star(product_attrs=["category", "product_number"]))


def run_unknown_member_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    return unknown_member_share_by_month(Star.for_extracts(spark, root).fact())


def run_category_mix_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return category_mix_by_gender(Star.for_extracts(spark, root).star(product_attrs=["category"], customer_attrs=["gender"]))


def run_sales_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_age_band(Star.for_extracts(spark, root).star(customer_attrs=["birthdate"]))


def run_customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return customer_lifetime_value(staging.run_stage_sales(spark, root))


def run_customers_without_sales(spark: SparkSession, root: str) -> DataFrame:
    return customers_without_sales(staging.run_stage_customers(spark, root), read_extract(spark, root, "crm_sales_details"))


def run_shipping_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    return shipping_delay_stats(staging.run_stage_sales(spark, root))


def run_repeat_customers_by_year(spark: SparkSession, root: str) -> DataFrame:
    return repeat_customers_by_year(staging.run_stage_sales(spark, root))


def run_new_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return new_customers_by_month(staging.run_stage_sales(spark, root))


def run_top_customers_share(spark: SparkSession, root: str) -> DataFrame:
    return top_customers_share(staging.run_stage_sales(spark, root))


def run_cost_change_margin_impact(spark: SparkSession, root: str) -> DataFrame:
    return cost_change_margin_impact(staging.run_stage_sales(spark, root), staging.run_stage_products(spark, root))


def run_order_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return order_size_distribution(staging.run_stage_sales(spark, root))


# ------------------------------------------------------- equivalent SQL (DuckDB)

REVENUE_MARGIN_BY_YEAR_CATEGORY_SQL = STAR_CTES + """
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CASE WHEN p_hit THEN p_category ELSE 'n/a' END AS category,
       CAST(sum(sales_amount) AS BIGINT) AS revenue,
       CAST(sum(sales_amount - quantity * CASE WHEN p_hit THEN p_cost ELSE 0 END) AS BIGINT) AS margin,
       count(*) AS lines
FROM star GROUP BY 1, 2
"""

REVENUE_BY_MONTH_COUNTRY_SQL = STAR_CTES + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CASE WHEN c_hit THEN c_country ELSE 'n/a' END AS country,
       CAST(sum(sales_amount) AS BIGINT) AS revenue, count(DISTINCT order_number) AS orders, count(*) AS lines
FROM star GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = STAR_CTES + """
, rev AS (
  SELECT p_category AS category, p_product_number AS product_number,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
  FROM star WHERE p_hit GROUP BY 1, 2)
SELECT category, CAST(rank AS INTEGER) AS rank, product_number, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_number ASC NULLS FIRST) AS rank
  FROM rev) WHERE rank <= 5
"""

UNKNOWN_MEMBER_SHARE_BY_MONTH_SQL = STAR_CTES + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS lines,
       count(*) FILTER (WHERE customer_key = '274B68192B056E268F128FF63BFCD4A4') AS unknown_customer,
       count(*) FILTER (WHERE product_key = '274B68192B056E268F128FF63BFCD4A4') AS unknown_product
FROM star GROUP BY 1
"""

CATEGORY_MIX_BY_GENDER_SQL = STAR_CTES + """
SELECT CASE WHEN c_hit THEN c_gender ELSE 'n/a' END AS gender,
       CASE WHEN p_hit THEN p_category ELSE 'n/a' END AS category,
       CAST(sum(sales_amount) AS BIGINT) AS revenue, count(*) AS lines
FROM star GROUP BY 1, 2
"""

SALES_BY_AGE_BAND_SQL = STAR_CTES + """
, aged AS (
  SELECT *, CASE WHEN c_hit AND c_birthdate IS NOT NULL AND order_date IS NOT NULL
                 THEN date_part('year', age(order_date, c_birthdate)) END AS age_years
  FROM star)
SELECT CASE WHEN age_years IS NULL OR age_years < 0 THEN 'unknown'
            WHEN age_years < 20 THEN '<20' WHEN age_years < 30 THEN '20-29' WHEN age_years < 40 THEN '30-39'
            WHEN age_years < 50 THEN '40-49' WHEN age_years < 60 THEN '50-59' WHEN age_years < 70 THEN '60-69'
            ELSE '70+' END AS age_band,
       CAST(sum(sales_amount) AS BIGINT) AS revenue, count(*) AS lines,
       count(DISTINCT CASE WHEN customer_key <> '274B68192B056E268F128FF63BFCD4A4' THEN customer_key END) AS customers
FROM aged GROUP BY 1
"""

CUSTOMER_LIFETIME_VALUE_SQL = STAGED_CTES.rstrip().rstrip(",") + """
SELECT sls_cust_id AS customer_id, min(sls_order_dt) AS first_order, max(sls_order_dt) AS last_order,
       count(DISTINCT sls_ord_num) AS orders, count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS revenue
FROM stage_sales WHERE sls_cust_id IS NOT NULL GROUP BY 1
"""

CUSTOMERS_WITHOUT_SALES_SQL = STAGED_CTES.rstrip().rstrip(",") + """
SELECT cst_id, cst_key, cst_create_date FROM stage_customers c
WHERE NOT EXISTS (SELECT 1 FROM crm_sales_details s WHERE s.sls_cust_id = c.cst_id)
"""

SHIPPING_DELAY_STATS_SQL = STAGED_CTES.rstrip().rstrip(",") + """
, d AS (SELECT *, sls_ship_dt - sls_order_dt AS delay FROM stage_sales
        WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL)
SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, count(*) AS lines, avg(delay) AS avg_delay,
       CAST(min(delay) AS INTEGER) AS min_delay, CAST(max(delay) AS INTEGER) AS max_delay,
       count(*) FILTER (WHERE delay < 0) AS negative_delay,
       count(*) FILTER (WHERE sls_due_dt < sls_ship_dt) AS shipped_after_due
FROM d GROUP BY 1
"""

REPEAT_CUSTOMERS_BY_YEAR_SQL = STAGED_CTES.rstrip().rstrip(",") + """
, c AS (SELECT year(sls_order_dt) AS y, sls_cust_id, count(DISTINCT sls_ord_num) AS n FROM stage_sales
        WHERE sls_cust_id IS NOT NULL AND sls_ord_num IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1, 2)
SELECT CAST(y AS INTEGER) AS order_year, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_share
FROM c GROUP BY 1
"""

NEW_CUSTOMERS_BY_MONTH_SQL = STAGED_CTES.rstrip().rstrip(",") + """
, s AS (SELECT * FROM stage_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
f AS (SELECT sls_cust_id, CAST(date_trunc('month', min(sls_order_dt)) AS DATE) AS first_month FROM s GROUP BY 1)
SELECT f.first_month, count(DISTINCT f.sls_cust_id) AS new_customers,
       CAST(coalesce(sum(s.sls_sales), 0) AS BIGINT) AS first_month_revenue
FROM f LEFT JOIN s ON s.sls_cust_id = f.sls_cust_id
                  AND CAST(date_trunc('month', s.sls_order_dt) AS DATE) = f.first_month
GROUP BY 1
"""

TOP_CUSTOMERS_SHARE_SQL = STAGED_CTES.rstrip().rstrip(",") + """
, c AS (SELECT sls_cust_id AS customer_id, CAST(sum(sls_sales) AS BIGINT) AS revenue, count(*) AS lines
        FROM stage_sales WHERE sls_cust_id IS NOT NULL GROUP BY 1)
SELECT CAST(rank AS INTEGER) AS rank, customer_id, revenue, lines,
       revenue / (SELECT CAST(sum(sls_sales) AS DOUBLE) FROM stage_sales) AS share
FROM (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id ASC) AS rank FROM c)
WHERE rank <= 10
"""

COST_CHANGE_MARGIN_IMPACT_SQL = STAGED_CTES.rstrip().rstrip(",") + """
, v AS (SELECT *, upper(rtrim(prd_key, ' ')) AS k FROM stage_products),
cur AS (SELECT k, prd_cost AS current_cost FROM (
          SELECT k, prd_cost, count(*) OVER (PARTITION BY k) AS versions,
                 row_number() OVER (PARTITION BY k ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST,
                   cat_id DESC NULLS LAST, prd_key DESC NULLS LAST, prd_nm DESC NULLS LAST,
                   prd_cost DESC NULLS LAST, prd_line DESC NULLS LAST) AS rn
          FROM v) WHERE versions >= 2 AND rn = 1),
pairs AS (SELECT v.k, s.sls_sales, s.sls_quantity, v.prd_cost FROM stage_sales s JOIN v
            ON upper(rtrim(s.sls_prd_key, ' ')) = v.k
           AND s.sls_order_dt BETWEEN v.prd_start_dt AND coalesce(v.prd_end_dt, DATE '9999-12-31'))
SELECT pairs.k AS product_number, count(*) AS lines,
       CAST(sum(sls_sales - sls_quantity * prd_cost) AS BIGINT) AS margin_in_force,
       CAST(sum(sls_sales - sls_quantity * current_cost) AS BIGINT) AS margin_current
FROM pairs JOIN cur ON pairs.k = cur.k GROUP BY 1
"""

ORDER_SIZE_DISTRIBUTION_SQL = STAGED_CTES.rstrip().rstrip(",") + """
, o AS (SELECT sls_ord_num, count(*) AS n, sum(sls_sales) AS r FROM stage_sales
        WHERE sls_ord_num IS NOT NULL GROUP BY 1)
SELECT n AS lines_per_order, count(*) AS orders, CAST(coalesce(sum(r), 0) AS BIGINT) AS revenue FROM o GROUP BY 1
"""


# ------------------------------------------------------ late-arriving master data


def late_arriving_customers(sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Per order month: lines, and lines whose customer's first record is dated after the order.

    Such lines meet no customer at load time in a daily feed, so they show
    how much the unknown member absorbs before the master data catches up.
    """
    first_seen = (
        raw_customers.where(F.col("cst_id").isNotNull())
        .groupBy(F.col("cst_id").alias("_cid"))
        .agg(F.min("cst_create_date").alias("_first_created"))
    )
    late = F.col("_first_created") > F.col("sls_order_dt")
    return (
        sales.where(F.col("sls_order_dt").isNotNull())
        .join(first_seen, F.col("sls_cust_id") == F.col("_cid"), "left")
        .groupBy(month_start("sls_order_dt").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(late).alias("late_customer_lines"),
            F.count_distinct(F.when(late, F.col("sls_cust_id"))).alias("late_customers"),
        )
    )


def run_late_arriving_customers(spark: SparkSession, root: str) -> DataFrame:
    return late_arriving_customers(staging.run_stage_sales(spark, root), read_extract(spark, root, "crm_cust_info"))


LATE_ARRIVING_CUSTOMERS_SQL = STAGED_CTES.rstrip().rstrip(",") + """
, first_seen AS (SELECT cst_id, min(cst_create_date) AS first_created FROM crm_cust_info
                 WHERE cst_id IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', s.sls_order_dt) AS DATE) AS order_month, count(*) AS lines,
       count(*) FILTER (WHERE f.first_created > s.sls_order_dt) AS late_customer_lines,
       count(DISTINCT CASE WHEN f.first_created > s.sls_order_dt THEN s.sls_cust_id END) AS late_customers
FROM stage_sales s LEFT JOIN first_seen f ON s.sls_cust_id = f.cst_id
WHERE s.sls_order_dt IS NOT NULL
GROUP BY 1
"""


def price_and_volume_effects(sales: DataFrame) -> DataFrame:
    """Each product's quantity and revenue per year beside those of the year before, and the revenue that the old price would have given.

    ``revenue_at_old_price - revenue_before`` is what volume changed, and
    ``revenue - revenue_at_old_price`` what price changed. Each year's totals
    count once for their own year and once as the past of the next, so no
    self-join is needed.
    """
    measured = sales.where("sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_quantity IS NOT NULL AND sls_sales IS NOT NULL")
    yearly = measured.groupBy(join_key("sls_prd_key").alias("product_number"), F.year("sls_order_dt").alias("year")).agg(
        _bigint_sum("sls_quantity").alias("q"), _bigint_sum("sls_sales").alias("r")
    )
    none = F.lit(0).cast("bigint")

    def entry(year: Column, *values: Column) -> Column:
        names = ("quantity_before", "revenue_before", "quantity", "revenue")
        return F.struct(year.alias("order_year"), *[v.alias(n) for v, n in zip(values, names)])

    year, q, r = F.col("year"), F.col("q"), F.col("r")
    both = yearly.select("product_number", F.inline(F.array(entry(year, none, none, q, r), entry(year + 1, q, r, none, none))))
    totals = both.groupBy("product_number", "order_year").agg(*[F.sum(c).alias(c) for c in ("quantity_before", "revenue_before", "quantity", "revenue")])
    span = measured.select(F.struct(F.min(F.year("sls_order_dt")).alias("first"), F.max(F.year("sls_order_dt")).alias("last"))).scalar()
    old_price = F.col("revenue_before") / F.nullif(F.col("quantity_before"), none)
    return totals.where((F.col("order_year") > span["first"]) & (F.col("order_year") <= span["last"])).withColumn(
        "revenue_at_old_price", F.col("quantity") * old_price
    )


def run_price_and_volume_effects(spark: SparkSession, root: str) -> DataFrame:
    return price_and_volume_effects(staging.run_stage_sales(spark, root))


PRICE_AND_VOLUME_EFFECTS_SQL = STAGED_CTES.rstrip().rstrip(",") + """
, yearly AS (
  SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, CAST(year(sls_order_dt) AS INTEGER) AS y, sum(sls_quantity) AS q, sum(sls_sales) AS r
  FROM stage_sales WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_quantity IS NOT NULL AND sls_sales IS NOT NULL GROUP BY 1, 2),
keys AS (SELECT product_number, y AS order_year FROM yearly UNION SELECT product_number, y + 1 FROM yearly)
SELECT k.product_number, k.order_year, CAST(coalesce(b.q, 0) AS BIGINT) AS quantity_before, CAST(coalesce(b.r, 0) AS BIGINT) AS revenue_before,
       CAST(coalesce(n.q, 0) AS BIGINT) AS quantity, CAST(coalesce(n.r, 0) AS BIGINT) AS revenue,
       coalesce(n.q, 0) * (CAST(b.r AS DOUBLE) / nullif(b.q, 0)) AS revenue_at_old_price
FROM keys k LEFT JOIN yearly n ON n.product_number = k.product_number AND n.y = k.order_year
LEFT JOIN yearly b ON b.product_number = k.product_number AND b.y = k.order_year - 1
WHERE k.order_year > (SELECT min(y) FROM yearly) AND k.order_year <= (SELECT max(y) FROM yearly)
"""
