"""Order-level merges into month partitions, high-water marks and re-keying."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.functions.keys import UNKNOWN_KEY
from starmart.schemas import FACT_COLUMNS, GOLD_DDL
from starmart.sources import storage

D = dt.date


def fact_rows(spark, rows):
    full = []
    for order, day, amount in rows:
        full.append((order, "PK", "CK", day, None, None, amount, 1, amount, dt.datetime(2025, 1, 1)))
    return spark.createDataFrame(full, GOLD_DDL["fact_sales"])


def stored(spark, scratch, rows):
    path = tempfile.mkdtemp(prefix="fact-", dir=scratch) + "/fact"
    storage.write_table(storage.with_month(fact_rows(spark, rows), "order_date"), path, ["order_month"], ["customer_key", "product_key"])
    return path


def multiset(df):
    return sorted(((r.order_number, r.order_date, r.sales_amount) for r in df.select(*FACT_COLUMNS).collect()), key=repr)


def bag(rows):
    return sorted(rows, key=repr)


def snapshot(path):
    out = {}
    for folder, _, names in os.walk(path):
        for name in names:
            if name.endswith(".parquet"):
                full = os.path.join(folder, name)
                out[full] = os.path.getmtime(full)
    return out


def test_hash_keys_stay_the_same_through_clustering(spark):
    rows = spark.range(50).select(F.upper(F.md5(F.col("id").cast("string"))).alias("key"), "id")
    got = storage.clustered(rows, ["key"], hash_keys=["key"]).collect()
    assert [r.key for r in got] == sorted(r.key for r in rows.collect())
    assert sorted(map(tuple, got)) == sorted(map(tuple, rows.collect()))


def test_a_merge_that_an_older_version_left_half_done_is_completed(spark, scratch):
    path = stored(spark, scratch, [("A", D(2020, 1, 5), 1), ("C", D(2020, 3, 1), 3)])
    staged = storage.stage_rows(storage.with_month(fact_rows(spark, [("A", D(2020, 2, 5), 9)]), "order_date"), scratch, "merge")
    note = {
        "staged_path": staged, "touched": [["2020-01-01"], ["2020-02-01"]], "columns": FACT_COLUMNS, "partition_cols": ["order_month"],
        "cluster_by": ["customer_key"], "publish": None, "arranged": True,
    }
    os.makedirs(f"{path}/{storage.NOTES}")
    with open(f"{path}/{storage.NOTES}/old.json", "w") as out:
        json.dump(note, out)
    assert storage.finish_replacements(spark, path) == 1
    assert multiset(spark.read.parquet(path)) == bag([("A", D(2020, 2, 5), 9), ("C", D(2020, 3, 1), 3)])
