"""Extreme and changed inputs, made up for the tests: overflows, outliers, long chains, no rejects, replaced files."""

from __future__ import annotations

import os

from starmart.operators import cleanse, quality
from starmart.operators.graph import connected_components
from starmart.plans import forecasting
from starmart.plans.warehouse import Warehouse, quarantine_report, reset_incremental_state
from starmart.session import work_folder
from starmart.streaming.source import delta_line_stream


def test_a_product_beyond_int_gives_null(spark):
    df = spark.createDataFrame([(None, 100_000, 100_000), (None, 2, 3)], "s int, q int, p int")
    assert [r.s for r in cleanse.repair_sales_amount(df, "s", "q", "p").orderBy("q").collect()] == [6, None]
    assert quality.check_sales_consistency(df.fillna(7), "s", "q", "p").count() == 2


def test_an_outlier_in_a_constant_group_scores_highest(spark):
    rows = [(f"SO{i}", "P1", i, 20240101, 10 * (1 + 99 * (i == 5)), 1 + 99 * (i == 5), 10) for i in range(60)]
    sales = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_sales int, sls_quantity int, sls_price int")
    scored = forecasting.sales_line_anomaly_scores(sales).collect()
    assert max(scored, key=lambda r: r.anomaly_score or 0).sls_ord_num == "SO5"


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1000).selectExpr("id * 7919 % 10007 AS node", "explode(array(id, id + 1)) AS key")
    assert {r.component for r in connected_components(spark, links).collect()} == {0}


def test_no_rejected_lines_give_an_empty_report(spark, scratch):
    wh = Warehouse(f"{scratch}/no-rejects")
    reset_incremental_state(spark, wh)
    assert quarantine_report(spark, wh).count() == 0


def test_a_replaced_input_gets_a_new_work_folder(spark, scratch):
    root = f"{scratch}/replaced"
    spark.range(3).write.parquet(f"{root}/t.parquet")
    before = work_folder(spark, "job", root)
    assert work_folder(spark, "job", root) == before
    spark.range(4).write.mode("overwrite").parquet(f"{root}/t.parquet")
    assert work_folder(spark, "job", root) != before


def test_old_files_are_streamed(spark, scratch):
    folder = f"{scratch}/old-files"
    for line_no in (1, 2):
        one = spark.createDataFrame([("f.csv", line_no, "x", None)], "file_name string, line_no int, line string, delivered_at timestamp_ntz")
        one.coalesce(1).write.mode("append").parquet(folder)
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part"))
    os.utime(f"{folder}/{parts[0]}", (1_000_000_000, 1_000_000_000))
    query = delta_line_stream(spark, folder, 1).writeStream.format("memory").queryName("old_files").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("old_files").count() == 2
