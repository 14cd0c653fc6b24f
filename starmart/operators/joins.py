"""Join operators of the star schema.

All joins are left equi-joins with no algorithm hint, except for lookups of
bounded size. Spark broadcasts a side only when its measured size is below
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merge joins; AQE
re-plans at runtime and splits skewed partitions (the house account, the
unknown product) of the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import OPEN_END_DATE, join_key


def enrich_from_sources(base: DataFrame, base_key: Column, lookups: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Chained left joins of ``base`` to lookups on normalized string keys.

    Each lookup is ``(df, key_column, columns_to_add)``. Every match yields a
    row; no match keeps the base row with NULLs.
    """
    out = base.withColumn("_bk", base_key)
    for i, (lk, key, cols) in enumerate(lookups):
        side = lk.select(join_key(key).alias(f"_lk{i}"), *[F.col(c) for c in cols])
        out = out.join(side, out["_bk"] == side[f"_lk{i}"], "left").drop(f"_lk{i}")
    return out.drop("_bk")


def lookup_attributes(df: DataFrame, lookup: DataFrame, on: tuple[str, str], cols: Sequence[str]) -> DataFrame:
    """Left join to a lookup on normalized keys; misses keep NULL attributes."""
    left, right = on
    side = lookup.select(join_key(right).alias("_lk"), *[F.col(c) for c in cols])
    return df.join(side, join_key(left) == side["_lk"], "left").drop("_lk")


def point_in_time_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: Column,
    dim_key: Column,
    at: str,
    valid_from: str,
    valid_to: str,
) -> DataFrame:
    """Left interval join: equal keys and ``valid_from <= at <= valid_to``.

    Both ends are inclusive and an open ``valid_to`` counts as 9999-12-31. The
    equality key lets Spark use a hash or sort-merge join rather than a
    nested loop; the range is a residual filter within each key.
    """
    f = fact.withColumn("_fk", fact_key)
    d = dim.withColumn("_dk", dim_key)
    cond = (
        (f["_fk"] == d["_dk"])
        & (f[at] >= d[valid_from])
        & (f[at] <= F.coalesce(d[valid_to], F.lit(OPEN_END_DATE).cast("date")))
    )
    return f.join(d, cond, "left").drop("_fk", "_dk")


def lookup_surrogate_key(fact: DataFrame, dim: DataFrame, on: tuple[str, str], key: str, out: str | None = None) -> DataFrame:
    """Left equi-join on an id to fetch the dimension's surrogate key."""
    left, right = on
    side = dim.select(F.col(right).alias("_id"), F.col(key).alias(out or key))
    return fact.join(side, fact[left] == side["_id"], "left").drop("_id")


# Rows of one busy key are dealt over so many groups.
SPREAD = 64


def spread_left_join(df: DataFrame, side: DataFrame, on: tuple[str, str], busy: Sequence[object], deal_by: Sequence[str]) -> DataFrame:
    """Left equi-join that deals the rows of ``busy`` keys, and those without a key, over many tasks.

    The few rows of ``side`` with a busy key are repeated for each group; the
    columns in ``deal_by`` decide a row's group. The result does not depend on
    which keys count as busy.
    """
    left, right = on
    busy = list(busy)
    group = F.pmod(F.xxhash64(*deal_by), F.lit(SPREAD)).cast("int")
    dealt = df.withColumn("_group", F.when(F.col(left).isNull() | F.col(left).isin(busy), group).otherwise(F.lit(0)))
    groups = F.when(F.col(right).isin(busy), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    repeated = side.withColumn("_side_group", F.explode(groups))
    return dealt.join(repeated, (dealt[left] == repeated[right]) & (dealt["_group"] == repeated["_side_group"]), "left").drop("_group", "_side_group")
