"""Column helpers and cleansing operators on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions import codes, dates, keys
from starmart.operators import cleanse


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_marital_status(spark):
    df = one_col(spark, [" s", "m ", "Single", None, "X"], "c string")
    assert [r[0] for r in df.select(codes.marital_status("c")).collect()] == ["Single", "Married", "n/a", "n/a", "n/a"]


def test_gender_long_and_short_forms(spark):
    df = one_col(spark, [" f", "MALE", "?", None, "Female"], "c string")
    long_forms = [r[0] for r in df.select(codes.gender("c")).collect()]
    short = [r[0] for r in df.select(codes.gender("c", long_forms=False)).collect()]
    assert long_forms == ["Female", "Male", "n/a", "n/a", "Female"]
    assert short == ["Female", "n/a", "n/a", "n/a", "n/a"]


def test_product_line(spark):
    df = one_col(spark, ["R ", "s", None, "t", "x"], "c string")
    assert [r[0] for r in df.select(codes.product_line("c")).collect()] == ["Road", "Other Sales", "n/a", "Touring", "n/a"]


def test_country(spark):
    df = one_col(spark, ["USA ", "de", " ", None, " France", "usa", "Österreich"], "c string")
    got = [r[0] for r in df.select(codes.country("c")).collect()]
    assert got == ["United States", "Germany", "n/a", "n/a", "France", "United States", "Österreich"]


def test_split_product_key(spark):
    df = spark.createDataFrame([(1, "EC-S1-P-0000007"), (2, "AB"), (3, None)], "id int, prd_key string")
    rows = cleanse.split_product_key(df, "prd_key").collect()
    assert [(r.cat_id, r.prd_key) for r in rows] == [("EC_S1", "P-0000007"), ("AB", ""), (None, None)]
    assert cleanse.split_product_key(df, "prd_key").columns == ["id", "cat_id", "prd_key"]


def test_parse_int_dates(spark):
    df = one_col(spark, [20240229, 0, 12345, None, 20230230, -1234567], "d int")
    got = [r[0] for r in df.select(dates.parse_yyyymmdd("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_parse_int_dates_strict_fails(spark):
    df = one_col(spark, [20230230], "d int")
    with pytest.raises(Exception):
        df.select(dates.parse_yyyymmdd("d", strict=True)).collect()


# (sales, quantity, price) in -> (sales, price) out, worked out by hand.
MEASURE_CASES = [
    ((60, 3, 20), (60, 20)),
    ((None, 3, 20), (60, 20)),
    ((-60, 3, 20), (60, 20)),
    ((61, 3, 20), (60, 20)),
    ((60, 3, None), (60, 20)),
    ((60, 3, -20), (60, 20)),
    ((7, 2, None), (7, 3)),
    ((90, 3, -20), (60, 30)),
    ((60, 3, 0), (0, 20)),
    ((None, 3, -20), (60, None)),
    ((None, 3, None), (None, None)),
    ((-7, 2, None), (None, -3)),
    ((60, 0, None), (60, None)),
    ((60, None, 20), (60, 20)),
]


def test_measure_repair_reads_original_row(spark):
    df = spark.createDataFrame([c for c, _ in MEASURE_CASES], "s int, q int, p int")
    got = [(r.s, r.p) for r in cleanse.repair_measures(df, "s", "q", "p").collect()]
    assert got == [want for _, want in MEASURE_CASES]


def test_strip_key_prefix(spark):
    df = one_col(spark, ["NASCU1", "nasCU1", "NASNAS1", "CUNAS1", None, "NA"], "cid string")
    got = [r[0] for r in cleanse.strip_key_prefix(df, "cid").collect()]
    assert got == ["CU1", "CU1", "NAS1", "CUNAS1", None, "NA"]


def test_strip_key_separators(spark):
    df = one_col(spark, ["CU-00-1", None], "cid string")
    assert [r[0] for r in cleanse.strip_key_separators(df, "cid").collect()] == ["CU001", None]


def test_null_future_dates(spark):
    df = one_col(spark, [dt.date(2025, 1, 1), dt.date(1910, 1, 1), dt.date(2025, 1, 2), None], "d date")
    got = [r[0] for r in cleanse.null_future_dates(df, "d", "2025-01-01").collect()]
    assert got == [dt.date(2025, 1, 1), dt.date(1910, 1, 1), None, None]


def test_trim_keeps_tabs(spark):
    df = one_col(spark, ["  a ", "\tb ", None], "c string")
    assert [r[0] for r in cleanse.trim_columns(df, ["c"]).collect()] == ["a", "\tb", None]


def test_audit_stamp_keeps_existing(spark):
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 5)), (2, None)], "id int, dwh_create_date timestamp_ntz")
    got = [r[1] for r in cleanse.audit_stamp(df, "2025-01-01 00:00:00").collect()]
    assert got == [dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 1)]


# Keys computed once and pinned: ASCII 'n/a', then UTF-16LE texts.
HASH_CASES = [
    (" k1 ", None, "482AB28545CC5A1074F8141400B36778"),
    (None, None, "884BEE3904C60AC9950D97F72FA6F142"),
    ("P1", dt.date(2020, 1, 1), "29CC026CD738C0CA3E32FEC008421212"),
]


def test_hash_keys(spark):
    df = spark.createDataFrame([(k, d) for k, d, _ in HASH_CASES], "k string, d date")
    got = df.select(
        F.when(F.col("d").isNull(), keys.hash_key("k")).otherwise(keys.versioned_hash_key("k", "d"))
    ).collect()
    assert [r[0] for r in got] == [h for _, _, h in HASH_CASES]
    assert spark.range(1).select(keys.hex_md5(F.lit("n/a"), "US-ASCII")).first()[0] == keys.UNKNOWN_KEY


def test_join_key(spark):
    df = one_col(spark, ["ab  ", " Ab", None], "c string")
    assert [r[0] for r in df.select(keys.join_key("c")).collect()] == ["AB", " AB", None]


def test_whole_years_between(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 3, 2), dt.date(2020, 3, 1)), (dt.date(2000, 3, 1), dt.date(2020, 3, 1)), (None, dt.date(2020, 1, 1))],
        "b date, d date",
    )
    assert [r[0] for r in df.select(dates.whole_years_between("b", "d")).collect()] == [19, 20, None]
