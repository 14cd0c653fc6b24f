"""Per-key ordering operators: newest row per key and validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by`` then ``tiebreak``.

    Every ordering column counts descending with NULLs last. Ties on all of
    them are broken by the remaining columns in table order (so exact copies
    collapse to one row and the choice never depends on partitioning).

    Built as ``max(struct(...))`` per key: a hash-partitioned aggregate with a
    map-side partial step, so a key holding a third of all rows is reduced
    in every input task before the shuffle instead of landing whole on one.
    """
    keys = list(keys)
    order = list(order_by) + list(tiebreak or [])
    rest = [c for c in df.columns if c not in keys and c not in order]
    ordered = order + rest
    top = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in ordered])).alias("_top"))
    return top.select(*[F.col(c) if c in keys else F.col(f"_top.{c}").alias(c) for c in df.columns])


def scd2_intervals(
    df: DataFrame,
    key: Column,
    start: str,
    end: str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Rebuild validity end dates from the next version's start.

    Versions with the same ``key`` are ordered by ``start`` then ``tiebreak``,
    ascending with NULLs first; the end is the next start minus one day and
    NULL for the last version. The source end date in ``end`` is replaced.
    Remaining columns are appended as a last tiebreak so the result is
    deterministic even for conflicting rows with equal keys.
    """
    rest = [c for c in df.columns if c not in (start, end, *tiebreak)]
    w = Window.partitionBy(key).orderBy(
        F.col(start).asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in tiebreak],
        *[F.col(c).asc_nulls_first() for c in rest],
    )
    next_end = F.date_sub(F.lead(F.col(start)).over(w), 1)
    return df.select(*[next_end.alias(end) if c == end else F.col(c) for c in df.columns])
