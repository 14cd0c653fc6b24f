"""Windows, joins and dimension rules on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions.keys import UNKNOWN_KEY
from starmart.operators import joins, quality, sketches, windows
from starmart.plans import marts, staging

D = dt.date
CUST_DDL = (
    "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date"
)
PRD_DDL = (
    "prd_id bigint, prd_key string, prd_nm string, prd_cost bigint, prd_line string, "
    "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
)
SALES_DDL = (
    "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, "
    "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
)


def test_latest_per_key_newest_date_nulls_last(spark):
    raw = spark.createDataFrame(
        [
            (1, "CU1", "a", "x", "S", "F", D(2020, 1, 1)),
            (1, "CU1", "b", "x", "S", "F", D(2020, 2, 1)),
            (1, "CU1", "c", "x", "S", "F", None),
            (None, "CU9", "n", "x", "S", "F", D(2021, 1, 1)),
            (2, "CU2", " z ", "y", "m", "MALE", D(2020, 1, 1)),
            (2, "CU2", " z ", "y", "m", "MALE", D(2020, 1, 1)),
        ],
        CUST_DDL,
    )
    rows = {r.cst_id: r for r in staging.stage_customers(raw).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].cst_firstname == "b"
    assert (rows[2].cst_firstname, rows[2].cst_marital_status, rows[2].cst_gndr) == ("z", "Married", "Male")


def test_latest_per_key_tie_breaks_descending(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 5), (1, None, 5)], "k int, t string, d int")
    assert windows.latest_per_key(df, ["k"], ["d"], ["t"]).collect()[0].t == "b"


def test_product_history_and_point_in_time(spark):
    raw = spark.createDataFrame(
        [
            (10, "AB-CD-P1", "first", None, "R ", dt.datetime(2020, 1, 1, 9, 30), dt.datetime(2019, 1, 1)),
            (11, "AB-CD-P1", "second", 7, "m", dt.datetime(2020, 3, 1), None),
        ],
        PRD_DDL,
    )
    products = staging.stage_products(raw)
    got = {r.prd_id: (r.prd_start_dt, r.prd_end_dt, r.prd_cost) for r in products.collect()}
    assert got == {10: (D(2020, 1, 1), D(2020, 2, 29), 0), 11: (D(2020, 3, 1), None, 7)}
    sales = staging.stage_sales(
        spark.createDataFrame(
            [("S1", "P1", 1, d, None, None, 10, 1, 10) for d in (20191231, 20200229, 20200301, None)]
            + [("S2", "p1 ", 1, 20200301, None, None, 10, 1, 10)],
            SALES_DDL,
        ),
        "2025-01-01 00:00:00",
    )
    lookup = {(r.sls_ord_num, r.sls_order_dt): r.prd_id for r in marts.point_in_time_product_lookup(sales, products).collect()}
    assert lookup == {
        ("S1", D(2019, 12, 31)): None,
        ("S1", D(2020, 2, 29)): 10,
        ("S1", D(2020, 3, 1)): 11,
        ("S1", None): None,
        ("S2", D(2020, 3, 1)): 11,
    }


def test_two_versions_same_start_share_key_and_are_reported(spark):
    raw = spark.createDataFrame(
        [
            (1, "AB-CD-P2", "x", 1, "R", dt.datetime(2020, 1, 1), None),
            (2, "AB-CD-P2", "y", 2, "R", dt.datetime(2020, 1, 1), None),
        ],
        PRD_DDL,
    )
    products = staging.stage_products(raw)
    assert quality.check_validity_interval(products, "prd_start_dt", "prd_end_dt").count() == 1
    cats = spark.createDataFrame([("AB_CD", "c", "s", "Yes")], "id string, cat string, subcat string, maintenance string")
    dim = marts.dim_products(products, cats)
    assert quality.duplicate_key_counts(dim, ["product_key"]).count() == 1


def test_customer_dimension_enrichment_and_precedence(spark):
    customers = staging.stage_customers(
        spark.createDataFrame(
            [
                (1, "CU1", "a", "b", "S", "M", D(2020, 1, 1)),
                (2, "CU2 ", "a", "b", "S", None, D(2020, 1, 1)),
                (3, "CU3", "a", "b", "S", None, D(2020, 1, 1)),
            ],
            CUST_DDL,
        )
    )
    demographics = staging.stage_demographics(
        spark.createDataFrame(
            [("NASCU1", D(1980, 1, 1), "Female"), ("cu2", D(1990, 1, 1), "Female"), ("CU3", None, None)],
            "cid string, bdate date, gen string",
        ),
        "2025-01-01",
    )
    locations = staging.stage_locations(
        spark.createDataFrame([("CU-2", "DE"), ("C-U2", "US")], "cid string, cntry string")
    )
    dim = marts.dim_customers(customers, demographics, locations)
    rows = dim.collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.customer_id, []).append(r)
    assert by_id[1][0].gender == "Male" and by_id[1][0].country is None
    assert sorted(r.country for r in by_id[2]) == ["Germany", "United States"]
    assert {r.gender for r in by_id[2]} == {"Female"}
    assert by_id[3][0].gender == "n/a"
    assert by_id[-1][0].customer_key == UNKNOWN_KEY and by_id[-1][0].first_name == "Unknown"


def test_fact_keys_never_null_and_rows_kept(spark):
    sales = staging.stage_sales(
        spark.createDataFrame(
            [
                ("S1", "P9", None, 20200101, None, None, 1, 1, 1),
                ("S1", "P9", None, 20200101, None, None, 1, 1, 1),
                (None, None, 5, None, None, None, None, None, None),
            ],
            SALES_DDL,
        ),
        "2025-01-01 00:00:00",
    )
    empty_p = spark.createDataFrame([], "product_key string, product_number string, valid_from date, valid_to date")
    empty_c = spark.createDataFrame([], "customer_key string, customer_id bigint")
    fact = marts.fact_sales(sales, empty_p, empty_c).collect()
    assert len(fact) == 3
    assert all(r.product_key == UNKNOWN_KEY and r.customer_key == UNKNOWN_KEY for r in fact)


def test_unknown_member_row(spark):
    products = staging.stage_products(spark.createDataFrame([], PRD_DDL))
    cats = spark.createDataFrame([], "id string, cat string, subcat string, maintenance string")
    row = marts.dim_products(products, cats).collect()[0]
    assert (row.product_key, row.product_id, row.cost, row.valid_from, row.valid_to, row.is_current) == (
        UNKNOWN_KEY, -1, 0, D(1900, 1, 1), None, 1
    )


def test_star_connectivity_does_not_multiply(spark):
    fact = spark.createDataFrame(
        [("O1", "PK", UNKNOWN_KEY, None), ("O2", "PK", "CK", None)],
        "order_number string, product_key string, customer_key string, order_date date",
    )
    dim_c = spark.createDataFrame([("CK",), ("CK",), (UNKNOWN_KEY,)], "customer_key string")
    dim_p = spark.createDataFrame([("PK",), ("PK",)], "product_key string")
    rows = quality.check_star_connectivity(fact, dim_c, dim_p).collect()
    assert [(r.order_number, r.customer_missing, r.product_missing) for r in rows] == [("O1", True, False)]


def test_star_connectivity_finds_strays_without_shuffling_the_fact(spark):
    lines = [("O1", "PK", "CK"), ("O2", "PK", "gone"), ("O2", "PK", "gone"), ("O3", "gone", "CK"), ("O4", None, "gone"), ("O5", UNKNOWN_KEY, None)]
    fact = spark.createDataFrame(lines, "order_number string, product_key string, customer_key string").withColumn("order_date", F.lit(None).cast("date"))
    dim_c = spark.createDataFrame([("CK",), (None,), (UNKNOWN_KEY,)], "customer_key string")
    dim_p = spark.createDataFrame([("PK",), ("PK",)], "product_key string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = quality.check_star_connectivity(fact, dim_c, dim_p)
        plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
        rows = sorted((r.order_number, r.customer_missing, r.product_missing) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert rows == [("O2", True, False), ("O2", True, False), ("O3", False, True), ("O4", True, True), ("O5", True, True)]
    below = [plan[i + 1] for i, line in enumerate(plan) if "Exchange hashpartitioning(customer_key" in line]
    assert below and all("Filter" in line or "Project" in line and "Filter" in plan[plan.index(line) + 1] for line in below), below


def test_strays_of_a_relationship_are_counted_by_key(spark):
    child = spark.createDataFrame([("a",), ("x",), ("x",), (None,)], "key string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    assert [tuple(r) for r in quality.check_relationship(child, "key", parent, "id").collect()] == [("x", 2)]


def test_untrimmed_and_profiles(spark):
    df = spark.createDataFrame([(" a", "b"), ("c\t", None), ("d ", "e")], "x string, y string")
    rows = quality.check_untrimmed(df, "t", ["x", "y"]).collect()
    assert sorted(r.value for r in rows) == [" a", "d "]
    profile = quality.distinct_values(df.where(F.col("x") == "c\t"), ["y"]).collect()
    assert [(r.column_name, r.value) for r in profile] == [("y", None)]


def test_lines_of_busy_customers_are_spread_over_tasks(spark):
    lines = spark.createDataFrame([(f"O{i}", 1 if i % 2 else 2 + i % 200) for i in range(4000)] + [("N", None), ("N", None), ("X", 999)], "o string, c bigint")
    customers = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), *((i, "e") for i in range(3, 210))], "id bigint, key string")
    busy = sketches.likely_heavy_hitters(lines, "c", 0.1)
    assert busy == [1]
    spread = joins.spread_left_join(lines, customers.hint("shuffle_merge"), ("c", "id"), busy, ["o"])
    plain = lines.join(customers, lines["c"] == customers["id"], "left")
    assert sorted(map(str, spread.collect())) == sorted(map(str, plain.collect()))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = spread.where("c = 1").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(tasks) > 4 and max(t["count"] for t in tasks) < 2000
    assert sketches.likely_heavy_hitters(lines.limit(0), "c", 0.1) == []
