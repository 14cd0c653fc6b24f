"""Revenue forecasts per category and anomaly scores for order lines.

Both are aggregate models fitted with Spark built-ins: the forecast uses
per-category least-squares trend (``regr_slope``/``regr_intercept``) times a
calendar-month seasonal index; anomaly scores are robust z-scores against
per-product and per-customer medians and median absolute deviations from
percentile sketches. Fitting is a grouped aggregate, so a hot product or
customer is combined map-side like any other group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.operators import sketches
from starmart.plans import staging
from starmart.plans.clock import EXTRACT_CLOCK
from starmart.plans.marts import Star

HORIZON_MONTHS = 3

# Consistency constant that turns a median absolute deviation into a standard deviation.
MAD_TO_SIGMA = 1.4826
MEAN_DEVIATION_TO_SIGMA = 1.2533  # the same for the mean absolute deviation


def monthly_category_revenue(star: DataFrame, as_of: str = EXTRACT_CLOCK.as_of) -> DataFrame:
    """Revenue per (category, month) with a running month index.

    Each category runs from its first month to the last month of all, with 0
    for months without sales. Orders dated after ``as_of`` do not count.
    """
    sold = (
        star.where(F.col("order_date") <= F.lit(as_of).cast("date"))
        .groupBy(F.coalesce("category", F.lit("n/a")).alias("category"), month_start("order_date").alias("month"))
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("double").alias("revenue"))
    )
    last = sold.select(F.max("month")).scalar()
    calendar = sold.groupBy("category").agg(F.min("month").alias("first")).select(
        "category", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    monthly = calendar.join(sold, ["category", "month"], "left").fillna(0.0, ["revenue"])
    return monthly.withColumn("t", F.months_between("month", F.lit("2000-01-01").cast("date")).cast("int"))


def fit_trend_seasonal(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-category linear trend and calendar-month seasonal index."""
    trend = history.groupBy("category").agg(
        F.regr_slope("revenue", "t").alias("slope"),
        F.regr_intercept("revenue", "t").alias("intercept"),
        F.avg("revenue").alias("mean_revenue"),
        F.max("t").alias("last_t"),
        F.count(F.lit(1)).alias("history_months"),
    )
    fitted = history.join(trend, "category").withColumn(
        "_fit", F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("mean_revenue"))
    )
    seasonal = fitted.groupBy("category", F.month("month").alias("moy")).agg(
        F.coalesce(F.avg(F.when(F.col("_fit") > 0, F.col("revenue") / F.col("_fit"))), F.lit(1.0)).alias("season")
    )
    return trend, seasonal


def forecast_monthly_revenue(history: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Revenue forecast for the ``horizon`` months after each category's last month."""
    trend, seasonal = fit_trend_seasonal(history)
    steps = trend.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    future = steps.withColumn("t", F.col("last_t") + F.col("step")).withColumn(
        "forecast_month", F.add_months(F.lit("2000-01-01").cast("date"), F.col("t"))
    )
    base = F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("mean_revenue"))
    return (
        future.join(seasonal, (future["category"] == seasonal["category"]) & (F.month("forecast_month") == seasonal["moy"]), "left")
        .select(
            future["category"],
            "forecast_month",
            "step",
            F.greatest(base * F.coalesce(F.col("season"), F.lit(1.0)), F.lit(0.0)).alias("revenue_forecast"),
            "slope",
            "history_months",
        )
    )


def _robust_z(value: Column, median: Column, mad: Column, mean_deviation: Column) -> Column:
    """Distance from the median in robust standard deviations.

    Where over half of a group has one value, the median deviation is 0 and the mean deviation gives the scale.
    """
    scale = F.coalesce(F.nullif(mad * F.lit(MAD_TO_SIGMA), F.lit(0.0)), F.nullif(mean_deviation * F.lit(MEAN_DEVIATION_TO_SIGMA), F.lit(0.0)))
    return F.when(value.isNull() | median.isNull(), None).when(scale.isNull(), F.when(value == median, 0.0).otherwise(F.lit(None))).otherwise(
        F.abs(value - median) / scale
    )


def group_medians(df: DataFrame, key: str, cols: list[str], prefix: str) -> DataFrame:
    """Median and median absolute deviation of ``cols`` per ``key`` (two sketch passes)."""
    med = df.groupBy(key).agg(*[sketches.approx_quantiles(c, [0.5])[0].alias(f"{prefix}{c}_med") for c in cols])
    dev = df.join(med, key).groupBy(key).agg(
        *[sketches.approx_quantiles(F.abs(F.col(c) - F.col(f"{prefix}{c}_med")), [0.5])[0].alias(f"{prefix}{c}_mad") for c in cols],
        *[F.avg(F.abs(F.col(c) - F.col(f"{prefix}{c}_med"))).alias(f"{prefix}{c}_dev") for c in cols],
    )
    return med.join(dev, key)


def sales_line_anomaly_scores(sales: DataFrame) -> DataFrame:
    """Robust z-scores of each line's price and quantity for its product and amount for its customer.

    ``anomaly_score`` is the largest of the three; NULL when none is known.
    """
    lines = sales.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
        F.col("sls_sales").cast("double").alias("amount"),
        F.col("sls_quantity").cast("double").alias("quantity"),
        F.col("sls_price").cast("double").alias("price"),
        F.upper(F.rtrim("sls_prd_key")).alias("_product"),
    )
    by_product = group_medians(lines.where(F.col("_product").isNotNull()), "_product", ["price", "quantity"], "p_")
    by_customer = group_medians(lines.where(F.col("sls_cust_id").isNotNull()), "sls_cust_id", ["amount"], "c_")
    scored = lines.join(by_product, "_product", "left").join(by_customer, "sls_cust_id", "left")
    z_price = _robust_z(F.col("price"), F.col("p_price_med"), F.col("p_price_mad"), F.col("p_price_dev"))
    z_qty = _robust_z(F.col("quantity"), F.col("p_quantity_med"), F.col("p_quantity_mad"), F.col("p_quantity_dev"))
    z_amount = _robust_z(F.col("amount"), F.col("c_amount_med"), F.col("c_amount_mad"), F.col("c_amount_dev"))
    return scored.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
        F.col("amount").cast("int").alias("sls_sales"),
        F.col("quantity").cast("int").alias("sls_quantity"),
        F.col("price").cast("int").alias("sls_price"),
        z_price.alias("price_z"), z_qty.alias("quantity_z"), z_amount.alias("amount_z"),
        F.greatest(z_price, z_qty, z_amount).alias("anomaly_score"),
    )


def run_forecast_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    history = monthly_category_revenue(Star.for_extracts(spark, root).star(product_attrs=["category"]))
    return forecast_monthly_revenue(history)


def run_sales_line_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return sales_line_anomaly_scores(staging.run_stage_sales(spark, root))


def holdout_split(history: DataFrame, horizon: int = HORIZON_MONTHS) -> tuple[DataFrame, DataFrame]:
    """Split monthly history into training months and each category's last ``horizon`` months."""
    w = Window.partitionBy("category")
    last = history.withColumn("_last", F.max("t").over(w))
    train = last.where(F.col("t") <= F.col("_last") - horizon).drop("_last")
    test = last.where(F.col("t") > F.col("_last") - horizon).drop("_last")
    return train, test
