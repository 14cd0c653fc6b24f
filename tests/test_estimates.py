"""Approximate reports against exact answers; sampling, forecasting, scoring and segments."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from starmart.plans import customers, estimates, forecasting, staging
from starmart.plans.clock import EXTRACT_CLOCK
from starmart.plans.marts import Star
from starmart.sources.tables import read_extract


def test_distinct_customers_within_tolerance(spark, small):
    sales = staging.run_stage_sales(spark, small)
    got = {r.order_month: r.customers for r in estimates.approx_distinct_customers_by_month(sales).collect()}
    exact = {
        r.m: r.n
        for r in sales.where("sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL")
        .groupBy(F.trunc("sls_order_dt", "month").alias("m"))
        .agg(F.count_distinct("sls_cust_id").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    errors = [abs(got[m] - n) / n for m, n in exact.items()]
    assert all(got[m] == n for m, n in exact.items() if n <= 100)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_order_value_quantiles_rank_tolerance(spark, small):
    sales = staging.run_stage_sales(spark, small)
    got = {r.order_year: r for r in estimates.approx_order_value_quantiles(sales).collect()}
    orders = (
        sales.where("sls_ord_num IS NOT NULL").groupBy("sls_ord_num")
        .agg(F.sum("sls_sales").alias("v"), F.min("sls_order_dt").alias("d"))
        .where("v IS NOT NULL AND d IS NOT NULL").toPandas()
    )
    orders["y"] = pd.to_datetime(orders["d"]).dt.year
    for year, group in orders.groupby("y"):
        values = np.sort(group["v"].to_numpy())
        n = len(values)
        row = got[year]
        assert row.orders == n
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            lo = np.searchsorted(values, est, side="left") + 1
            hi = np.searchsorted(values, est, side="right")
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sample_is_whole_orders_and_reproducible(spark, small):
    raw = read_extract(spark, small, "crm_sales_details")
    a = estimates.sample_orders_for_audit(raw, 0.01, 42)
    b = estimates.sample_orders_for_audit(raw.repartition(7), 0.01, 42)
    chosen = {r[0] for r in a.select("sls_ord_num").distinct().collect()}
    assert chosen == {r[0] for r in b.select("sls_ord_num").distinct().collect()}
    lines_per_order = raw.groupBy("sls_ord_num").count()
    sampled = a.groupBy("sls_ord_num").count()
    assert sampled.join(lines_per_order, ["sls_ord_num", "count"], "left_anti").count() == 0
    orders = raw.select("sls_ord_num").where("sls_ord_num IS NOT NULL").distinct().count()
    expected, sd = 0.01 * orders, math.sqrt(orders * 0.01 * 0.99)
    assert abs(len(chosen) - expected) <= 4 * sd
    assert chosen != {r[0] for r in estimates.sample_orders_for_audit(raw, 0.01, 7).select("sls_ord_num").distinct().collect()}


def test_months_without_sales_count_as_zero(spark):
    rows = [("A", "2024-01-05", 10), ("A", "2024-03-09", 30), ("B", "2024-03-01", 5), ("B", "2024-04-30", None), (None, "2024-04-01", 1), ("A", "2049-01-01", 9), ("A", None, 9)]
    star = spark.createDataFrame(rows, "category string, day string, sales_amount int").withColumn("order_date", F.col("day").cast("date"))
    got = {(r.category, r.month.month): r.revenue for r in forecasting.monthly_category_revenue(star).collect()}
    assert got == {("A", 1): 10, ("A", 2): 0, ("A", 3): 30, ("A", 4): 0, ("B", 3): 5, ("B", 4): 0, ("n/a", 4): 1}


def test_forecast_matches_brute_force_fit(spark, small):
    history = forecasting.monthly_category_revenue(Star(spark, small).star(product_attrs=["category"]))
    train, test = forecasting.holdout_split(history)
    got = forecasting.forecast_monthly_revenue(train).toPandas()
    frame = train.toPandas()
    for category, group in frame.groupby("category"):
        t, y = group["t"].to_numpy(float), group["revenue"].to_numpy(float)
        if len(group) < 2 or np.var(t) == 0:
            continue
        slope, intercept = np.polyfit(t, y, 1)
        fit = intercept + slope * t
        month = pd.to_datetime(group["month"]).dt.month.to_numpy()
        ratio = pd.Series(np.where(fit > 0, y / np.where(fit > 0, fit, 1), np.nan)).groupby(month).mean()
        rows = got[got["category"] == category]
        for r in rows.itertuples():
            step_t = t.max() + r.step
            season = ratio.get(pd.Timestamp(r.forecast_month).month, np.nan)
            season = 1.0 if pd.isna(season) else season
            want = max((intercept + slope * step_t) * season, 0.0)
            assert math.isclose(r.revenue_forecast, want, rel_tol=1e-6, abs_tol=1e-3)
    # Held-out accuracy: on total revenue the forecast is within 50% of what happened.
    actual = test.groupBy("month").agg(F.sum("revenue").alias("a")).toPandas()
    predicted = got.groupby("forecast_month")["revenue_forecast"].sum()
    joined = actual.assign(p=actual["month"].map(lambda m: predicted.get(m, np.nan))).dropna()
    assert len(joined) > 0
    assert (abs(joined["p"] - joined["a"]) / joined["a"]).median() < 0.5


def test_anomaly_scores_match_pandas(spark, tiny):
    sales = staging.run_stage_sales(spark, tiny)
    got = forecasting.sales_line_anomaly_scores(sales).toPandas()
    assert len(got) == sales.count()
    lines = sales.toPandas()
    lines["product"] = lines["sls_prd_key"].str.rstrip(" ").str.upper()
    med = lines.groupby("product")["sls_price"].median()
    # Medians from the sketch are values at the middle rank; compare where the group is odd-sized.
    sizes = lines.groupby("product")["sls_price"].count()
    got["product"] = got["sls_prd_key"].str.rstrip(" ").str.upper()
    odd = [p for p, n in sizes.items() if n % 2 == 1 and lines.loc[lines["product"] == p, "sls_price"].notna().all()]
    sample = got[got["product"].isin(odd[:20])]
    for r in sample.itertuples():
        m = med[r.product]
        dev = (lines.loc[lines["product"] == r.product, "sls_price"] - m).abs().sort_values().to_numpy()
        mad = dev[(len(dev) - 1) // 2]
        if mad == 0 or pd.isna(r.sls_price):
            continue
        assert math.isclose(r.price_z, abs(r.sls_price - m) / (1.4826 * mad), rel_tol=1e-9)
    assert (got["anomaly_score"].dropna() >= 0).all()


def test_segments_are_nearest_centres(spark, tiny):
    star = Star(spark, tiny).star(customer_attrs=["country", "birthdate"])
    features = customers.customer_features(star, EXTRACT_CLOCK.as_of)
    model, prepared = customers.segment_model(features, k=3)
    rows = model.transform(prepared).select("features", "segment").toPandas()
    centres = np.array([np.asarray(c) for c in model.stages[-1].clusterCenters()])
    assert len(rows) == features.count() and set(rows["segment"]) <= {0, 1, 2}
    for vector, segment in zip(rows["features"], rows["segment"]):
        distances = ((centres - vector.toArray()) ** 2).sum(axis=1)
        assert distances[segment] <= distances.min() + 1e-9
    seg = customers.customer_segments(features, k=3).toPandas()
    same = seg.groupby(["recency_days", "frequency", "revenue", "country", "age"], dropna=False)["segment"].nunique()
    assert (same == 1).all()


def test_identity_groups_are_transitive(spark):
    # Made-up customer records: 1-2 share a key, 2-3 share another, 4 stands alone.
    rows = [(1, "CU1"), (2, " cu1"), (2, "CU2"), (3, "CU2 "), (4, "CU4"), (5, None), (None, "CU1")]
    df = spark.createDataFrame(
        [(i, k, None, None, None, None, None) for i, k in rows],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date",
    )
    got = {r.cst_id: (r.group_id, r.group_size) for r in customers.customer_identity_groups(spark, df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}
