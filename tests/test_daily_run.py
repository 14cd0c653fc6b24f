"""Daily loads: late and partial deliveries, refreshed dimensions, line changes, safe replacement."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.plans import line_changes, order_feeds, procedural, warehouse
from starmart.plans.warehouse import Warehouse
from starmart.schemas import LINE_CHANGES_DDL
from starmart.sources import delta_files, storage
from starmart.testing import assert_rows_equal


def built(spark, scratch, folder, buckets=0) -> Warehouse:
    wh = Warehouse(tempfile.mkdtemp(prefix="daily-", dir=scratch), buckets)
    warehouse.build_full_from_extracts(spark, wh, folder)
    return wh


@pytest.fixture(scope="module")
def after_the_day(spark, tiny):
    return warehouse.run_daily_warehouse_run(spark, tiny).toPandas()


def test_parts_of_files_in_reversed_order_equal_one_run(spark, scratch, tiny):
    lines = delta_files.read_delta_lines(spark, tiny)
    at_once, in_parts = built(spark, scratch, tiny), built(spark, scratch, tiny, buckets=3)
    warehouse.apply_delta_files(spark, at_once, lines)
    # Merges follow the stored layout, whatever the setting is by then.
    in_parts = Warehouse(in_parts.root, 5)
    middle = dt.datetime(2025, 1, 2, 12)
    newer = F.col("delivered_at") > F.lit(middle)
    for part in (newer & (F.col("line_no") % 2 == 0), newer & (F.col("line_no") % 2 == 1), ~newer):
        warehouse.apply_delta_files(spark, in_parts, lines.where(part))
    assert_rows_equal(in_parts.fact(spark).toPandas(), at_once.fact(spark).toPandas())
    assert_rows_equal(warehouse.stored_mark(spark, in_parts).toPandas(), warehouse.stored_mark(spark, at_once).toPandas())
    assert_rows_equal(
        warehouse.quarantine_report(spark, in_parts).toPandas(), warehouse.run_quarantine_report(spark, tiny).toPandas()
    )


@pytest.mark.parametrize("cluster_by", [[], ["id"]])
def test_a_failed_write_keeps_the_old_table(spark, scratch, cluster_by):
    folder = tempfile.mkdtemp(prefix="replace-", dir=scratch)
    path = f"{folder}/t"
    storage.staged_replace(spark, spark.range(5), path, folder, cluster_by=cluster_by)
    broken = spark.range(9).select(F.when(F.col("id") == 7, F.raise_error(F.lit("broken row")).cast("bigint")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken row"):
        storage.staged_replace(spark, broken, path, folder, cluster_by=cluster_by)
    assert spark.read.parquet(path).count() == 5
    assert storage.staged_replace(spark, spark.range(6), path, folder, cluster_by=cluster_by) == 6
    assert spark.read.parquet(path).count() == 6


def change(seq, op, order, line, amount=None):
    return (seq, dt.datetime(2025, 1, 2, 0, 0, seq), op, order, line, "P", 1, 20240105, None, None, amount, 1, amount)


def test_remaining_lines(spark):
    changes = [
        change(1, "I", "A", 1, 10), change(3, "U", "A", 1, 30), change(2, "U", "A", 1, 20),
        change(4, "I", "B", None, 40), change(5, "I", "B", 2, 50), change(6, "D", "B", None), change(7, "I", "B", 3, 70),
        change(8, "I", "C", 1, 80), change(9, "D", "C", 1),
        change(10, "D", "D", None), change(11, "I", "D", None, 110),
    ]
    left = order_feeds.remaining_lines(spark.createDataFrame(changes, LINE_CHANGES_DDL)).collect()
    assert sorted((r.sls_ord_num, r.sls_sales, r.dwh_create_date.second) for r in left) == [("A", 30, 3), ("B", 70, 7), ("D", 110, 11)]


def test_line_changes_may_arrive_late_and_repeated(spark, scratch, tiny):
    changes = line_changes.read_extract(spark, tiny, "crm_sales_line_changes")
    wh = built(spark, scratch, tiny)
    for part in ("change_seq % 2 = 1", "change_seq % 3 != 1", "true"):
        line_changes.apply_order_line_changes(spark, wh, changes.where(part))
    assert line_changes.apply_order_line_changes(spark, wh, changes) == []
    assert_rows_equal(wh.fact(spark).toPandas(), line_changes.run_apply_order_line_changes(spark, tiny).toPandas())


def test_the_later_word_on_an_order_wins(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    line = lambda order, at, amount: ("f", 2, True, None, order, "P", 1, 20240105, None, None, amount, 1, amount, at, "")
    delivered = spark.createDataFrame([line("A", day(3), 1), line("B", day(5), 2), line("C", day(4), 3), line("D", day(6), 4), line(None, day(2), 5)], warehouse.DELIVERED_DDL)
    said = lambda seq, at, op, order: (seq, at, op, order, None if op == "D" else 1, "P", 1, 20240105, None, None, 10 * seq, 1, 10 * seq)
    changes = spark.createDataFrame([said(1, day(4), "I", "A"), said(2, day(4), "I", "B"), said(3, day(4), "U", "C"), said(4, day(7), "D", "D")], LINE_CHANGES_DDL)
    ledger = order_feeds.ledger_entries(delivered, "delivered_at", order_feeds.DELTA_FILES).unionByName(
        order_feeds.ledger_entries(changes, "changed_at", order_feeds.LINE_CHANGES)
    )
    rows = order_feeds.decided_lines(ledger, delivered, changes).collect()
    assert {(r.sls_ord_num, r.sls_sales) for r in rows} == {("A", 10), ("B", 2), ("C", 30), (None, 5)} and len(rows) == 4


def test_impossible_dates(spark):
    days = spark.createDataFrame([(20240230,), (20240229,), (0,), (None,), (123,), (-1234567,)], "day int")
    assert [r[0] for r in days.select(procedural.has_impossible_date(["day"])).collect()] == [True, False, False, False, False, True]


def test_a_build_has_no_differences_from_itself(spark, tiny):
    fact = procedural.marts.Star.for_extracts(spark, tiny).fact()
    assert procedural.migration_parity_report(fact, fact).count() == 0


def test_differing_orders_are_found_in_one_shuffle(spark):
    ddl = "order_number string, product_key string, customer_key string, order_date date, shipping_date date, due_date date, sales_amount int, quantity int, price int"
    line = lambda order, amount, quantity, price: (order, "P", "C", None, None, None, amount, quantity, price)
    old = [line("same", 1, 1, 1), line("same", 1, 1, 1), line("copies", 2, 1, 2), line("copies", 2, 1, 2), line("copies", 3, 1, 3), line("nulls", 5, None, 4), line(None, 7, 1, 7)]
    new = [line("same", 1, 1, 1), line("same", 1, 1, 1), line("copies", 2, 1, 2), line("copies", 3, 1, 3), line("copies", 3, 1, 3), line("nulls", 5, 4, None), line("new", None, 1, 1)]
    report = procedural.migration_parity_report(spark.createDataFrame(old, ddl), spark.createDataFrame(new, ddl))
    want = {("copies", 3, 3, 7, 8), ("nulls", 1, 1, 5, 5), (None, 1, 0, 7, 0), ("new", 0, 1, 0, 0)}
    assert {tuple(r) for r in report.collect()} == want and report.count() == len(want)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1
