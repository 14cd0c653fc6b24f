"""Gold models: customer and product dimensions and the sales fact.

The dimensions are hash keyed, so they are built without any global
numbering. The fact is the staged sales lines joined to the product version
in force on the order date (an equi-join on the normalized product number
with the date range as a residual filter) and to the customer's key; misses
point to the unknown member so keys are never NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.codes import NOT_AVAILABLE
from starmart.functions.keys import UNKNOWN_KEY, hash_key, join_key, versioned_hash_key
from starmart.operators import dimensions, joins, sketches
from starmart.plans import staging
from starmart.plans.clock import EXTRACT_CLOCK, Clock
from starmart.schemas import FACT_COLUMNS
from starmart.session import work_folder
from starmart.sources import storage
from starmart.sources.tables import read_extract, table_path

# Unknown member rows, by column (columns not listed are NULL).
UNKNOWN_CUSTOMER = {
    "customer_key": UNKNOWN_KEY,
    "customer_id": -1,
    "customer_number": NOT_AVAILABLE,
    "first_name": "Unknown",
    "last_name": "Unknown",
    "country": NOT_AVAILABLE,
    "marital_status": NOT_AVAILABLE,
    "gender": NOT_AVAILABLE,
}
UNKNOWN_PRODUCT = {
    "product_key": UNKNOWN_KEY,
    "product_id": -1,
    "product_number": NOT_AVAILABLE,
    "product_name": "Unknown",
    "category_id": NOT_AVAILABLE,
    "category": NOT_AVAILABLE,
    "subcategory": NOT_AVAILABLE,
    "maintenance": NOT_AVAILABLE,
    "cost": 0,
    "product_line": NOT_AVAILABLE,
    "valid_from": "1900-01-01",
    "is_current": 1,
}


def dim_customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension without its unknown member.

    ERP rows are not deduplicated: a repeated customer number yields one
    dimension row per match, which the quality checks then report.
    """
    enriched = joins.enrich_from_sources(
        customers,
        join_key("cst_key"),
        [(demographics, "cid", ["bdate", "gen"]), (locations, "cid", ["cntry"])],
    )
    gender = F.coalesce(F.nullif(F.col("cst_gndr"), F.lit(NOT_AVAILABLE)), F.col("gen"), F.lit(NOT_AVAILABLE))
    return enriched.select(
        hash_key("cst_key").alias("customer_key"),
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        gender.alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    return dimensions.add_unknown_member(dim_customer_rows(customers, demographics, locations), UNKNOWN_CUSTOMER)


def dim_product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension without its unknown member.

    The category table is a fixed lookup list of a few dozen rows, so it
    is broadcast; product versions keep one row per category match.
    """
    looked_up = joins.lookup_attributes(
        products, categories, ("cat_id", "id"), ["cat", "subcat", "maintenance"]
    )
    return looked_up.select(
        versioned_hash_key("prd_key", "prd_start_dt").alias("product_key"),
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_end_dt").isNull().cast("int").alias("is_current"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    return dimensions.add_unknown_member(dim_product_rows(products, categories), UNKNOWN_PRODUCT)


def sales_star(
    sales: DataFrame,
    product_rows: DataFrame,
    customer_rows: DataFrame,
    product_attrs: Sequence[str] = (),
    customer_attrs: Sequence[str] = (),
    carry: Sequence[str] = (),
    busy: Sequence[int] = (),
) -> DataFrame:
    """Fact lines with attributes of the dimension rows they were matched to.

    Returns the fact columns plus the requested dimension attributes and the
    columns of ``sales`` named in ``carry``. A line
    that matched no row takes the unknown member's attributes. Each
    combination of matches is one row, exactly as in the fact. The lines of
    customers in ``busy`` are spread over many tasks.
    """
    prod = product_rows.select(
        "product_number", "valid_from", "valid_to", F.col("product_key").alias("_pk"),
        *[F.col(a).alias(f"_p_{a}") for a in product_attrs],
    )
    cust = customer_rows.select(
        F.col("customer_id").alias("_cid"), F.col("customer_key").alias("_ck"),
        *[F.col(a).alias(f"_c_{a}") for a in customer_attrs],
    )
    # Customers outgrow a broadcast long before products do, so lines are shuffled for them first, while they are narrow.
    if busy:
        with_customer = joins.spread_left_join(sales, cust, ("sls_cust_id", "_cid"), busy, ["sls_ord_num", "sls_prd_key"])
    else:
        with_customer = sales.join(cust, sales["sls_cust_id"] == cust["_cid"], "left")
    star = joins.point_in_time_join(
        with_customer, prod, join_key("sls_prd_key"), join_key("product_number"), "sls_order_dt", "valid_from", "valid_to"
    )
    # The customer's id, not the long key, tells a match, so reports without the key need not carry it through the joins.
    p_hit, c_hit = F.col("_pk").isNotNull(), F.col("_cid").isNotNull()
    return star.select(
        F.col("sls_ord_num").alias("order_number"),
        F.coalesce(F.col("_pk"), F.lit(UNKNOWN_KEY)).alias("product_key"),
        F.coalesce(F.col("_ck"), F.lit(UNKNOWN_KEY)).alias("customer_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        F.col("dwh_create_date"),
        *[
            F.when(p_hit, F.col(f"_p_{a}")).otherwise(F.lit(UNKNOWN_PRODUCT.get(a))).alias(a)
            for a in product_attrs
        ],
        *[
            F.when(c_hit, F.col(f"_c_{a}")).otherwise(F.lit(UNKNOWN_CUSTOMER.get(a))).alias(a)
            for a in customer_attrs
        ],
        *carry,
    )


# Customers with a larger share of all order lines, such as a house account, would keep one task busy.
BUSY_SHARE = 0.005


def busy_customers(sales: DataFrame) -> list[int]:
    """The ids of customers with a large share of all order lines."""
    return sketches.likely_heavy_hitters(sales, "sls_cust_id", BUSY_SHARE)


def fact_sales(sales: DataFrame, product_rows: DataFrame, customer_rows: DataFrame, busy: Sequence[int] = ()) -> DataFrame:
    """Every staged order line keyed to its product version and customer."""
    return sales_star(sales, product_rows, customer_rows, busy=busy).select(*FACT_COLUMNS)


def point_in_time_product_lookup(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each staged order line with the product version in force on its order date.

    A line matching no version keeps one row with NULL version columns.
    """
    versions = products.select(
        F.col("prd_key").alias("_key"), "prd_id", "prd_start_dt", "prd_end_dt", "prd_cost"
    )
    joined = joins.point_in_time_join(
        sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt"),
        versions, join_key("sls_prd_key"), join_key("_key"), "sls_order_dt", "prd_start_dt", "prd_end_dt",
    )
    return joined.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "prd_id", "prd_start_dt", "prd_cost")


# Extracts the dimension rows are built from.
DIMENSION_INPUTS = ("crm_cust_info", "erp_cust_az12", "erp_loc_a101", "crm_prd_info", "erp_px_cat_g1v2")


class Star:
    """The silver models and dimension rows of one extract folder.

    With a ``store`` folder the dimension rows are written there once and
    read back, so the fact joins see their real size: Spark broadcasts them
    when they are under its broadcast threshold and sort-merge joins them
    otherwise. Computed on the fly, a dimension's size estimate is unusable
    (joins without statistics multiply it) and the large sales side would be
    shuffled for each dimension.
    """

    def __init__(self, spark: SparkSession, root: str, clock: Clock = EXTRACT_CLOCK, store: str | None = None):
        self.spark = spark
        self.silver = staging.staged(spark, root, clock)
        self.store = store
        self._stored: dict[str, DataFrame] = {}

    @classmethod
    def for_extracts(cls, spark: SparkSession, root: str, clock: Clock = EXTRACT_CLOCK) -> "Star":
        """A star whose dimension rows are stored in the shared work folder of ``root``.

        The folder is named by a digest of the dimension inputs and the clock,
        so queries over unchanged extracts reuse the stored rows.
        """
        inputs = [table_path(root, t) for t in DIMENSION_INPUTS]
        tag = storage.input_fingerprint(spark, inputs) + "-" + clock.as_of
        return cls(spark, root, clock, store=f"{work_folder(spark, 'dimension_rows', root)}/{tag}")

    def _materialized(self, name: str, rows: DataFrame) -> DataFrame:
        if self.store is None:
            return rows
        if name not in self._stored:
            path = f"{self.store}/{name}"
            if not storage.is_table(self.spark, path):
                storage.staged_replace(self.spark, rows, path, self.store)
            self._stored[name] = self.spark.read.parquet(path)
        return self._stored[name]

    @property
    def customer_rows(self) -> DataFrame:
        s = self.silver
        return self._materialized("customer_rows", dim_customer_rows(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]))

    @property
    def product_rows(self) -> DataFrame:
        return self._materialized("product_rows", dim_product_rows(self.silver["crm_prd_info"], self.silver["erp_px_cat_g1v2"]))

    @property
    def sales(self) -> DataFrame:
        return self.silver["crm_sales_details"]

    def dim_customers(self) -> DataFrame:
        return dimensions.add_unknown_member(self.customer_rows, UNKNOWN_CUSTOMER)

    def dim_products(self) -> DataFrame:
        return dimensions.add_unknown_member(self.product_rows, UNKNOWN_PRODUCT)

    def fact(self) -> DataFrame:
        return fact_sales(self.sales, self.product_rows, self.customer_rows, busy_customers(self.sales))

    def star(self, product_attrs: Sequence[str] = (), customer_attrs: Sequence[str] = ()) -> DataFrame:
        return sales_star(self.sales, self.product_rows, self.customer_rows, product_attrs, customer_attrs, busy=busy_customers(self.sales))


def run_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).dim_customers()


def run_dim_products(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).dim_products()


def run_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return Star.for_extracts(spark, root).fact()


def run_point_in_time_product_lookup(spark: SparkSession, root: str) -> DataFrame:
    return point_in_time_product_lookup(
        staging.run_stage_sales(spark, root), staging.stage_products(read_extract(spark, root, "crm_prd_info"))
    )


# Equivalent SQL (DuckDB) for the gold models, built on the staging SQL as CTEs.
# For ASCII text, MD5 over UTF-16LE bytes equals MD5 over the text with a NUL
# byte after each character.

_STAGED_CTES = f"""
WITH stage_customers AS ({staging.STAGE_CUSTOMERS_SQL}),
stage_products AS ({staging.STAGE_PRODUCTS_SQL}),
stage_sales AS ({staging.STAGE_SALES_SQL}),
stage_demographics AS ({staging.STAGE_DEMOGRAPHICS_SQL}),
stage_locations AS ({staging.STAGE_LOCATIONS_SQL}),
stage_categories AS ({staging.STAGE_CATEGORIES_SQL}),
"""


def star_select_sql(sales: str) -> str:
    """SELECT keying staged order lines of ``sales`` to the dimension rows, with attributes."""
    return f"""
  SELECT s.sls_ord_num AS order_number,
         coalesce(p.product_key, '274B68192B056E268F128FF63BFCD4A4') AS product_key,
         coalesce(c.customer_key, '274B68192B056E268F128FF63BFCD4A4') AS customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price, s.dwh_create_date,
         p.product_key IS NOT NULL AS p_hit, p.category AS p_category, p.cost AS p_cost,
         p.product_number AS p_product_number, p.product_name AS p_product_name, p.subcategory AS p_subcategory,
         p.product_line AS p_product_line, p.valid_to AS p_valid_to, c.customer_id AS c_customer_id,
         c.customer_key IS NOT NULL AS c_hit, c.country AS c_country, c.gender AS c_gender,
         c.birthdate AS c_birthdate
  FROM {sales} s
  LEFT JOIN product_rows p
    ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
   AND s.sls_order_dt BETWEEN p.valid_from AND coalesce(p.valid_to, DATE '9999-12-31')
  LEFT JOIN customer_rows c ON s.sls_cust_id = c.customer_id"""


def _utf16_md5_sql(text: str) -> str:
    return f"upper(md5(regexp_replace({text}, '(.)', '\\1' || chr(0), 'g')))"


_DIM_CTES = _STAGED_CTES + f"""
customer_rows AS (
  SELECT {_utf16_md5_sql("coalesce(upper(trim(c.cst_key, ' ')), '') || '||'")} AS customer_key,
         c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
         CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
         d.bdate AS birthdate, c.cst_create_date AS create_date
  FROM stage_customers c
  LEFT JOIN stage_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
  LEFT JOIN stage_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))),
product_rows AS (
  SELECT {_utf16_md5_sql("coalesce(upper(trim(p.prd_key, ' ')), '') || '||' || coalesce(strftime(p.prd_start_dt, '%Y-%m-%d'), '')")}
           AS product_key,
         p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
         g.cat AS category, g.subcat AS subcategory, g.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
         p.prd_start_dt AS valid_from, p.prd_end_dt AS valid_to, CAST(p.prd_end_dt IS NULL AS INTEGER) AS is_current
  FROM stage_products p
  LEFT JOIN stage_categories g ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(g.id, ' '))),
star AS ({star_select_sql("stage_sales")})
"""

DIM_CUSTOMERS_SQL = _DIM_CTES + """
SELECT * FROM customer_rows
UNION ALL
SELECT '274B68192B056E268F128FF63BFCD4A4', -1, 'n/a', 'Unknown', 'Unknown', 'n/a', 'n/a', 'n/a', NULL, NULL
"""

DIM_PRODUCTS_SQL = _DIM_CTES + """
SELECT * FROM product_rows
UNION ALL
SELECT '274B68192B056E268F128FF63BFCD4A4', -1, 'n/a', 'Unknown', 'n/a', 'n/a', 'n/a', 'n/a', 0, 'n/a',
       DATE '1900-01-01', NULL, 1
"""

FACT_SALES_SQL = _DIM_CTES + """
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price,
       dwh_create_date
FROM star
"""

POINT_IN_TIME_PRODUCT_LOOKUP_SQL = _STAGED_CTES.rstrip().rstrip(",") + """
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, p.prd_id, p.prd_start_dt, p.prd_cost
FROM stage_sales s
LEFT JOIN stage_products p
  ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
 AND s.sls_order_dt BETWEEN p.prd_start_dt AND coalesce(p.prd_end_dt, DATE '9999-12-31')
"""

# Used by the report SQL of other modules.
STAR_CTES = _DIM_CTES
STAGED_CTES = _STAGED_CTES
