"""Withdrawn deliveries, published changes, the fact's history, master records and customer reach."""

from __future__ import annotations

import datetime as dt
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from starmart.plans import fact_history, line_changes, reach, single_view, staging, warehouse, withdrawals
from starmart.plans.warehouse import Warehouse
from starmart.sources import delta_files
from starmart.testing import assert_rows_equal

from conftest import duck


def built(spark, scratch, folder) -> Warehouse:
    wh = Warehouse(tempfile.mkdtemp(prefix="corrections-", dir=scratch))
    warehouse.build_full_from_extracts(spark, wh, folder)
    return wh


def test_withdrawing_all_days_restores_the_full_build(spark, scratch, tiny):
    wh, base = built(spark, scratch, tiny), staging.run_stage_sales(spark, tiny)
    before = wh.fact(spark).toPandas()
    lines = delta_files.read_delta_lines(spark, tiny).where("delivered_at < '2025-01-05'")
    days = [str(r[0]) for r in lines.select(F.to_date("delivered_at")).distinct().collect()]
    late = (F.col("line_no") == 2) & (F.to_date("delivered_at") == F.lit(days[0]).cast("date"))
    warehouse.apply_delta_files(spark, wh, lines.where(~late))
    assert withdrawals.withdraw_delivery(spark, wh, base, "1999-01-01") == []
    for day in sorted(days, reverse=True):
        assert withdrawals.withdraw_delivery(spark, wh, base, day)
    assert_rows_equal(wh.fact(spark).toPandas(), before)
    # Neither a late part of a withdrawn file nor a run after a full build brings its lines back.
    warehouse.apply_delta_files(spark, wh, lines)
    assert_rows_equal(wh.fact(spark).toPandas(), before)
    warehouse.build_full_from_extracts(spark, wh, tiny)
    warehouse.apply_delta_files(spark, wh, lines)
    assert_rows_equal(wh.fact(spark).toPandas(), before)


def test_withdrawn_orders_return_to_what_line_changes_said(spark, scratch, tiny):
    wh, base = built(spark, scratch, tiny), staging.run_stage_sales(spark, tiny)
    line_changes.apply_order_line_changes(spark, wh, line_changes.read_extract(spark, tiny, "crm_sales_line_changes"))
    before = wh.fact(spark).toPandas()
    resent = line_changes.read_extract(spark, tiny, "crm_sales_resent_lines")
    day = str(resent.select(F.to_date(F.max("delivered_at"))).first()[0])
    warehouse.apply_delta_files(spark, wh, resent.where(F.to_date("delivered_at") == F.lit(day).cast("date")))
    withdrawals.withdraw_delivery(spark, wh, base, day)
    assert_rows_equal(wh.fact(spark).toPandas(), before)


def fact_rows(spark, rows):
    """Fact lines of (order, month, amount), NULL elsewhere."""
    ddl = "order_number string, product_key string, customer_key string, order_date date, shipping_date date, due_date date, sales_amount int, quantity int, price int, dwh_create_date timestamp_ntz"
    return spark.createDataFrame([(o, "P", "C", dt.date(2024, m, 1), None, None, a, None, None, None) for o, m, a in rows], ddl)


def test_the_history_shows_the_fact_as_it_stood(spark, scratch, tiny):
    wh, lines = built(spark, scratch, tiny), delta_files.read_delta_lines(spark, tiny)
    fact_history.record_deliveries(spark, wh, lines.where("delivered_at < '2025-01-05'"))
    fact_history.record_deliveries(spark, wh, lines)
    fact_history.record_deliveries(spark, wh, lines)
    history = fact_history.fact_history(fact_history.recorded_states(spark, wh))
    assert_rows_equal(fact_history.fact_as_of(history, "2025-01-01").toPandas(), wh.fact(spark).toPandas())
    for time in ("2025-01-04 12:00:00", "2025-12-31"):
        warehouse.apply_delta_files(spark, wh, lines.where(F.col("delivered_at") <= F.lit(time).cast("timestamp_ntz")))
        assert_rows_equal(fact_history.fact_as_of(history, time).toPandas(), wh.fact(spark).toPandas())


def test_each_attribute_comes_from_the_newest_record_that_has_it(spark):
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "cst_id bigint, group_id bigint")
    d = dt.date
    people = spark.createDataFrame([
        (1, "Ann", "Old", "Single", "n/a", "France", d(1980, 1, 1), d(2024, 1, 1)), (2, "", "New", "n/a", "n/a", "Spain", None, d(2024, 5, 1)),
        (2, "Bea", "New", "n/a", "n/a", "Italy", None, d(2024, 5, 1)), (1, "Cleo", "None", "Married", "Female", None, None, None),
    ], "customer_id bigint, first_name string, last_name string, marital_status string, gender string, country string, birthdate date, create_date date")
    sales = spark.createDataFrame([(1, "A", 5), (2, "A", 7), (2, "B", None), (2, None, 1), (9, "C", 9), (None, "D", 9)], "sls_cust_id bigint, sls_ord_num string, sls_sales int")
    got = {r.group_id: tuple(r)[1:] for r in single_view.single_customer_view(groups, people, sales).collect()}
    assert got == {
        1: ([1, 2], "Bea", "New", "Single", "Female", "Italy", d(1980, 1, 1), 2, 13),
        3: ([3], None, None, None, None, None, None, 0, 0),
    }


def test_reach_is_within_its_error_and_small_groups_are_exact(spark, small):
    keys = ["period_level", "period_start", "all_countries", "country", "all_categories", "category"]
    read = lambda rows: {tuple(str(r[k])[:10] if k == "period_start" and r[k] else r[k] for k in keys): (r["customers"], r["revenue"]) for r in rows}
    got = read([r.asDict() for r in reach.run_customer_reach_by_level(spark, small).collect()])
    cursor = duck(small).execute(reach.EXACT_CUSTOMER_REACH_SQL)
    names = [c[0] for c in cursor.description]
    want = read([dict(zip(names, r)) for r in cursor.fetchall()])
    assert got.keys() == want.keys()
    for key, (customers, revenue) in want.items():
        assert got[key][1] == revenue and abs(got[key][0] - customers) <= (0.05 * customers if customers > 100 else 0)


def test_new_and_emptied_months_renew_only_their_summaries(spark, scratch):
    folder = tempfile.mkdtemp(prefix="reach-", dir=scratch)
    lines = lambda rows: spark.createDataFrame([(c, dt.date(2024, m, 1), "x", None, 5) for c, m in rows], "customer_key string, order_month date, country string, category string, sales_amount int")
    reach.refresh_months(spark, lines([("a", 1), ("b", 1), ("a", 2)]), f"{folder}/t", folder)
    # The wrong rows of January are not looked at.
    reach.refresh_months(spark, lines([("z", 1), ("b", 3), ("c", 3)]), f"{folder}/t", folder, [dt.date(2024, 2, 1), dt.date(2024, 3, 1)])
    rows = reach.reach_by_level(spark.read.parquet(f"{folder}/t")).where("all_countries AND all_categories").collect()
    assert {(r.period_level, r.period_start): (r.customers, r.revenue) for r in rows} == {
        ("month", dt.date(2024, 1, 1)): (2, 10), ("month", dt.date(2024, 3, 1)): (2, 10), ("quarter", dt.date(2024, 1, 1)): (3, 20),
        ("year", dt.date(2024, 1, 1)): (3, 20), ("all", None): (3, 20),
    }
