"""Approximate aggregates and reproducible sampling.

Distinct counts use mergeable HLL sketches (exact in their list mode for
small groups), quantiles use Spark's percentile sketch, and sampling hashes
the sampling key with a seed, so the choice never depends on data layout.
All are partial aggregates or row-local expressions: nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: about 0.8% relative standard error.
HLL_LG_K = 14

# Rank accuracy of percentile sketches: rank error at most 1/accuracy of the group.
PERCENTILE_ACCURACY = 10000

_UNIT = float(1 << 53)


def approx_distinct(col: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated distinct count of a column, from an HLL sketch."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_quantiles(col: str | Column, probabilities: Sequence[float], accuracy: int = PERCENTILE_ACCURACY) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, list(probabilities), accuracy)


def uniform_hash(key: str | Column, seed: int) -> Column:
    """A value in [0, 1) decided only by the key and the seed."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), k), F.lit(1 << 53)) / F.lit(_UNIT)


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """All rows of the keys chosen with probability ``fraction`` (NULL keys never)."""
    return df.where(F.col(key).isNotNull() & (uniform_hash(key, seed) < F.lit(fraction)))


def heavy_hitters(df: DataFrame, key: str, min_share: float, count_col: str = "lines") -> DataFrame:
    """Keys holding at least ``min_share`` of the non-NULL rows, with their counts.

    Counts are combined map-side before the shuffle, so the shuffle carries
    one row per key and partition; the share threshold is a scalar subquery.
    """
    keyed = df.where(F.col(key).isNotNull())
    total = keyed.select(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return counts.where(F.col(count_col) >= total * F.lit(min_share))


def likely_heavy_hitters(df: DataFrame, key: str, min_share: float, tracked: int = 10_000) -> list[object]:
    """The keys that hold about ``min_share`` of the rows or more, from a small sketch of each partition; keys near the limit may be missed."""
    top = F.expr(f"approx_top_k({key}, {int(1 / min_share)}, {tracked})")
    found = df.agg(top.alias("top"), F.count(F.lit(1)).alias("rows")).first()
    return [t["item"] for t in found["top"] or [] if t["item"] is not None and t["count"] >= min_share * found["rows"]]
