"""Surrogate keys, version flags and unknown members of dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.codes import NOT_AVAILABLE
from starmart.functions.keys import UNKNOWN_KEY, hash_key, versioned_hash_key


def hash_surrogate_key(df: DataFrame, key: str, out: str, encoding: str = "UTF-16LE") -> DataFrame:
    return df.withColumn(out, hash_key(key, encoding=encoding))


def versioned_surrogate_key(df: DataFrame, key: str, start: str, out: str, encoding: str = "UTF-16LE") -> DataFrame:
    return df.withColumn(out, versioned_hash_key(key, start, encoding=encoding))


def flag_current_version(df: DataFrame, valid_to: str, out: str = "is_current") -> DataFrame:
    return df.withColumn(out, F.col(valid_to).isNull().cast("int"))


def source_precedence(df: DataFrame, cols: Sequence[str], out: str, missing: str = NOT_AVAILABLE) -> DataFrame:
    """First value that is neither NULL nor ``missing``, else ``missing``."""
    return df.withColumn(out, F.coalesce(*[F.nullif(F.col(c), F.lit(missing)) for c in cols], F.lit(missing)))


def default_unknown_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unmatched dimension keys point to the unknown member."""
    return df.select(*[F.coalesce(F.col(c), F.lit(UNKNOWN_KEY)).alias(c) if c in cols else F.col(c) for c in df.columns])


def add_unknown_member(dim: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Append one placeholder row, typed like ``dim``.

    ``values`` gives the row's non-NULL values by column; the rest are NULL.
    """
    spark = SparkSession.getActiveSession() or dim.sparkSession
    row = spark.range(1).select(
        *[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in dim.schema.fields]
    )
    return dim.unionByName(row)
