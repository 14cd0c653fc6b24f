"""Customer-level analytics: identity groups and behavioural segments."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import whole_years_between
from starmart.functions.keys import UNKNOWN_KEY
from starmart.operators.graph import connected_components
from starmart.plans.clock import EXTRACT_CLOCK
from starmart.plans.marts import Star
from starmart.session import work_folder
from starmart.sources import storage
from starmart.sources.tables import read_extract


def customer_identity_groups(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """Group customer ids that share a normalized customer number, transitively.

    Returns each id with its group's smallest id and the group's size.
    """
    links = customers.where(F.col("cst_id").isNotNull()).select(
        F.col("cst_id").alias("node"), F.upper(F.trim(F.col("cst_key"))).alias("key")
    )
    groups = connected_components(spark, links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("cst_id"), F.col("component").alias("group_id"), "group_size"
    )


def customer_features(star: DataFrame, as_of: str) -> DataFrame:
    """Recency, frequency, revenue, country and age per known customer key.

    ``star`` carries ``country`` and ``birthdate`` of the matched customer.
    """
    known = star.where(F.col("customer_key") != UNKNOWN_KEY)
    as_of_date = F.lit(as_of).cast("date")
    return known.groupBy("customer_key").agg(
        F.datediff(as_of_date, F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_number").alias("frequency"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("revenue"),
        F.max("country").alias("country"),
        whole_years_between(F.max("birthdate"), as_of_date).alias("age"),
    )


def segment_model(features: DataFrame, k: int = 5, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """Fit k-means on scaled recency, frequency, log revenue, age and country.

    Missing recency or age are filled with the median (scalar subqueries) so
    every customer gets a segment. Returns the fitted pipeline and the
    prepared rows it was fitted on. Training and assignment are distributed
    (Spark ML); the model itself is k centres.
    """
    median_recency = features.select(F.percentile_approx("recency_days", 0.5)).scalar()
    median_age = features.select(F.percentile_approx("age", 0.5)).scalar()
    prepared = features.select(
        "customer_key",
        "recency_days",
        "frequency",
        "revenue",
        "country",
        "age",
        F.coalesce(F.col("recency_days"), median_recency).cast("double").alias("_recency"),
        F.col("frequency").cast("double").alias("_frequency"),
        F.log1p(F.greatest(F.col("revenue"), F.lit(0))).alias("_revenue"),
        F.coalesce(F.col("age"), median_age).cast("double").alias("_age"),
        F.coalesce("country", F.lit("n/a")).alias("_country"),
    )
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="_country", outputCol="_country_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_country_ix"], outputCols=["_country_vec"]),
            VectorAssembler(inputCols=["_recency", "_frequency", "_revenue", "_age"], outputCol="_numeric"),
            StandardScaler(inputCol="_numeric", outputCol="_scaled", withMean=True, withStd=True),
            VectorAssembler(inputCols=["_scaled", "_country_vec"], outputCol="features"),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    return pipeline.fit(prepared), prepared


def customer_segments(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Each customer's k-means segment, with the features it was clustered on."""
    model, prepared = segment_model(features, k, seed)
    return model.transform(prepared).select(
        "customer_key", "recency_days", "frequency", "revenue", "country", "age", F.col("segment").cast("int")
    )


def run_customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return customer_identity_groups(spark, read_extract(spark, root, "crm_cust_info"))


def run_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    star = Star.for_extracts(spark, root).star(customer_attrs=["country", "birthdate"])
    folder = work_folder(spark, "customer_segments", root)
    # Each step of the model reads the features; they are computed once.
    features = storage.materialize_table(spark, customer_features(star, EXTRACT_CLOCK.as_of), f"{folder}/features", folder)
    return customer_segments(features)


# Equivalent SQL (DuckDB): reachability over id pairs that share a key.
CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL),
links AS (SELECT DISTINCT cst_id, upper(trim(cst_key, ' ')) AS k FROM crm_cust_info
          WHERE cst_id IS NOT NULL AND cst_key IS NOT NULL),
pairs AS (SELECT DISTINCT a.cst_id AS s, b.cst_id AS d FROM links a JOIN links b ON a.k = b.k),
reach(s, d) AS (
  SELECT cst_id, cst_id FROM nodes
  UNION
  SELECT r.s, p.d FROM reach r JOIN pairs p ON r.d = p.s)
SELECT s AS cst_id, min(d) AS group_id, count(*) AS group_size FROM reach GROUP BY s
"""
