"""Delta-file line parsing: acceptance rules and quarantine reasons."""

from __future__ import annotations

import datetime as dt

from starmart.plans import deltas
from starmart.sources import delta_files

AT = dt.datetime(2025, 1, 2, 4, 0)

# Made-up delta lines for the test, each with the reason it must get.
LINES = [
    (1, "SLS_ORD_NUM,SLS_PRD_KEY,SLS_CUST_ID,SLS_ORDER_DT,SLS_SHIP_DT,SLS_DUE_DT,SLS_SALES,SLS_QUANTITY,SLS_PRICE\r", "header"),
    (2, "SO1,P-1,10,20250101,20250103,20250105,20,2,10\r", None),
    (3, "SO1,P-1,10,20250101,20250103,20250105,20,2,10\r\r", "bad_number"),
    (4, "", "field_count"),
    (5, "SO2,P-2,10,20250101", "field_count"),
    (6, "SO3,P-3,10,20250101,20250103,20250105,20,2,10,extra", "field_count"),
    (7, "SO4,P-4,1O,20250101,20250103,20250105,20,2,10", "bad_number"),
    (8, '"SO5,P-5,10,20250101,20250103,20250105,20,2,10"', "bad_number"),
    (9, "SO6,,,,,,,,", None),
    (10, "SO7,P-7,+10,20250101,20250103,20250105,-20,2,0010", None),
    (11, "SO8,P-8,99999999999,20250101,20250103,20250105,2147483648,2,10", "bad_number"),
    (12, "SO9,P-9, 10,20250101,20250103,20250105,20,2,10", "bad_number"),
    (13, ' "SO10",p-10 ,10,20250101,20250103,20250105,20,2,10', None),
]


def lines_frame(spark):
    rows = [("f1.csv", n, text, AT) for n, text, _ in LINES]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, delivered_at timestamp_ntz")


def test_reasons(spark):
    parsed = {r.line_no: r for r in delta_files.parse_delta_lines(lines_frame(spark)).collect()}
    assert 1 not in parsed
    for n, _, reason in LINES[1:]:
        assert parsed[n].reason == reason, n
        assert parsed[n].accepted == (reason is None)


def test_values(spark):
    parsed = {r.line_no: r for r in delta_files.parse_delta_lines(lines_frame(spark)).collect()}
    assert (parsed[2].sls_ord_num, parsed[2].sls_cust_id, parsed[2].sls_price) == ("SO1", 10, 10)
    assert (parsed[9].sls_prd_key, parsed[9].sls_cust_id, parsed[9].sls_price) == (None, None, None)
    assert (parsed[10].sls_cust_id, parsed[10].sls_sales, parsed[10].sls_price) == (10, -20, 10)
    assert (parsed[13].sls_ord_num, parsed[13].sls_prd_key) == (' "SO10"', "p-10 ")
    assert parsed[7].sls_ord_num is None


def test_summary_and_quarantine(spark, scratch):
    lines = lines_frame(spark)
    summary = deltas.delta_file_summary(lines).collect()[0]
    assert (summary.data_lines, summary.accepted, summary.rejected_field_count, summary.rejected_bad_number) == (12, 4, 3, 5)
    assert summary.orders == 4
    path = f"{scratch}/quarantine-test"
    delta_files.write_quarantine(lines, path)
    delta_files.write_quarantine(lines, path)
    assert spark.read.parquet(path).count() == 8


def test_reject_limit(spark):
    lines = lines_frame(spark)
    delta_files.enforce_reject_limit(lines, 0)
    delta_files.enforce_reject_limit(lines, 8)
    try:
        delta_files.enforce_reject_limit(lines, 7)
    except ValueError as exc:
        assert "f1.csv" in str(exc)
    else:
        raise AssertionError("reject limit not enforced")


def test_resent_orders_identical_flag(spark):
    rows = [
        ("a.csv", 1, "h", dt.datetime(2025, 1, 2)),
        ("a.csv", 2, "SO1,P,1,20250101,,,5,1,5", dt.datetime(2025, 1, 2)),
        ("a.csv", 3, "SO2,P,1,20250101,,,5,1,5", dt.datetime(2025, 1, 2)),
        ("b.csv", 1, "h", dt.datetime(2025, 1, 3)),
        ("b.csv", 2, "SO1,P,1,20250101,,,5,1,5", dt.datetime(2025, 1, 3)),
        ("b.csv", 3, "SO2,P,1,20250101,,,6,1,6", dt.datetime(2025, 1, 3)),
        ("c.csv", 1, "h", dt.datetime(2025, 1, 4)),
        ("c.csv", 2, "SO2,P,1,20250101,,,5,1,5", dt.datetime(2025, 1, 4)),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string, delivered_at timestamp_ntz")
    report = {r.sls_ord_num: r for r in deltas.resent_orders_report(lines).collect()}
    assert (report["SO1"].files, report["SO1"].identical) == (2, True)
    assert (report["SO2"].files, report["SO2"].identical) == (3, False)
    assert report["SO2"].last_delivered == dt.datetime(2025, 1, 4)
