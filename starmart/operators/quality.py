"""Data-quality checks. Each returns its violations; an empty result passes.

A predicate that evaluates to NULL is never a violation. Checks that count
per key use partial aggregation, and checks against a dimension compare
distinct keys with it, so a repeated dimension key never multiplies rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import UNKNOWN_KEY
from starmart.operators.incremental import flag_possible_keys


def _any(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


# Conditions on single rows. NULL means that the row does not fail.


def is_missing(*cols: str) -> Column:
    return _any([F.col(c).isNull() for c in cols])


def is_untrimmed(*cols: str) -> Column:
    return _any([F.coalesce(F.col(c) != F.trim(F.col(c)), F.lit(False)) for c in cols])


def is_negative_or_missing(col: str) -> Column:
    return (F.col(col) < 0) | F.col(col).isNull()


def ends_early(start: str, end: str) -> Column:
    return F.col(end) < F.col(start)


def is_after(first: str, later: Sequence[str]) -> Column:
    return _any([F.col(first) > F.col(c) for c in later])


def is_inconsistent(sales: str, qty: str, price: str) -> Column:
    """The amount is not quantity times price, or one of them is missing or not positive."""
    s, q, p = F.col(sales), F.col(qty), F.col(price)
    return (
        F.coalesce(s != q.cast("bigint") * p.cast("bigint"), F.lit(False))
        | s.isNull() | q.isNull() | p.isNull()
        | (s <= 0) | (q <= 0) | (p <= 0)
    )


def is_outside(col: str, lo: str, hi: str) -> Column:
    return (F.col(col) < F.lit(lo).cast("date")) | (F.col(col) > F.lit(hi).cast("date"))


def with_failed_checks(df: DataFrame, checks: Mapping[str, Column], out: str = "failed_checks") -> DataFrame:
    """Add the names of all checks that a row fails, ascending; every condition is evaluated in the same scan."""
    return df.withColumn(out, F.array_compact(F.array(*[F.when(checks[name], F.lit(name)) for name in sorted(checks)])))


def duplicate_key_counts(df: DataFrame, keys: Sequence[str], count_col: str = "duplicate_count") -> DataFrame:
    """Key values that occur more than once, with their counts; NULL is a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that repeat or are NULL, with their row counts."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("duplicate_count"))
    return counted.where((F.col("duplicate_count") > 1) | _any([F.col(k).isNull() for k in keys]))


def check_untrimmed(df: DataFrame, table_name: str, cols: Sequence[str], leading_only: bool = False) -> DataFrame:
    """One row per (row, column) whose value has leading or trailing spaces.

    All columns are inspected in one scan: each row is unpivoted into
    (column, value) pairs and filtered.
    """
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]))
    strip = F.ltrim if leading_only else F.trim
    return (
        df.select(pairs)
        .where(F.col("value") != strip(F.col("value")))
        .select(F.lit(table_name).alias("table_name"), "column_name", "value")
    )


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    return df.where(is_negative_or_missing(col))


def check_validity_interval(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.where(ends_early(start, end))


def check_int_dates(df: DataFrame, col: str, lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Integer dates that are not positive, not 8 digits or out of bounds.

    The calendar is not checked. 0 is reported as NULL.
    """
    c = F.col(col)
    bad = (c <= 0) | (F.length(c.cast("string")) != 8) | (c > hi) | (c < lo)
    return df.where(bad).select(F.nullif(c, F.lit(0)).alias(col))


def check_date_order(df: DataFrame, first: str, later: Sequence[str]) -> DataFrame:
    return df.where(is_after(first, later))


def check_sales_consistency(df: DataFrame, sales: str, qty: str, price: str) -> DataFrame:
    """Distinct (sales, quantity, price) triples that do not add up, sorted."""
    s, q, p = F.col(sales), F.col(qty), F.col(price)
    return (
        df.where(is_inconsistent(sales, qty, price))
        .select(sales, qty, price)
        .distinct()
        .orderBy(s.asc_nulls_first(), q.asc_nulls_first(), p.asc_nulls_first())
    )


def check_date_range(df: DataFrame, col: str, lo: str, hi: str) -> DataFrame:
    """Distinct non-NULL dates before ``lo`` or after ``hi``."""
    return df.where(is_outside(col, lo, hi)).select(col).distinct()


def check_star_connectivity(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fact lines whose customer or product key matches no real dimension row.

    Lines that point to the unknown members or have no key are reported. The
    fact's distinct keys are compared with the dimensions first; only lines that
    may have a key found missing are then joined with them.
    """
    lines = fact.select("order_number", "product_key", "customer_key", "order_date")
    columns = [*lines.columns, "customer_missing", "product_missing"]
    dims = {"customer": dim_customers, "product": dim_products}
    known = {name: dim.select(F.col(f"{name}_key").alias(f"_{name}")).where(F.col(f"_{name}") != UNKNOWN_KEY) for name, dim in dims.items()}
    for name, real in known.items():
        key = F.col(f"{name}_key")
        used = fact.where(key != UNKNOWN_KEY).select(key.alias(f"_b_{name}_key")).distinct()
        strays = used.join(real, F.col(f"_b_{name}_key") == F.col(f"_{name}"), "left_anti")
        lines = flag_possible_keys(lines, strays, [f"{name}_key"], f"_{name}_stray").withColumn(f"{name}_missing", key.isNull() | (key == UNKNOWN_KEY))
    unsure = F.col("_customer_stray") | F.col("_product_stray")
    missing = F.col("customer_missing") | F.col("product_missing")
    checked = lines.where(unsure)
    for name, real in known.items():
        checked = checked.join(real.distinct(), F.col(f"{name}_key") == F.col(f"_{name}"), "left").withColumn(f"{name}_missing", F.col(f"_{name}").isNull())
    return lines.where(~unsure & missing).select(*columns).unionByName(checked.where(missing).select(*columns))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur in more than one row."""
    return duplicate_key_counts(df.where(F.col(col).isNotNull()), [col])


def null_counts(df: DataFrame, model: str, cols: Sequence[str]) -> DataFrame:
    """NULL counts of several columns in one pass: (model, column_name, null_count)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols]))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child keys equal to no parent key, each with its number of ``rows``; rows are counted before the shuffle."""
    used = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(field).alias("_parent"))
    return used.join(parents, F.col(col) == F.col("_parent"), "left_anti")


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct (column_name, value) pairs of several columns in one scan."""
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]))
    return df.select(pairs).distinct()


def sorted_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
