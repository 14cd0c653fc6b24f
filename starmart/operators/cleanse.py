"""Row-local cleansing transforms.

Each is a whole-table transform built from native column expressions, so it
runs inside whole-stage codegen with no shuffle and chains with
``df.transform``. Functions that take several columns rewrite them in place
and keep the column order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import codes, dates


def _replace(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select columns in mapping order and give them business names."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove leading and trailing spaces (U+0020 only; tabs stay)."""
    return _replace(df, {c: F.trim(F.col(c)) for c in cols})


def decode_marital_status(df: DataFrame, col: str) -> DataFrame:
    return _replace(df, {col: codes.marital_status(col)})


def decode_gender(df: DataFrame, col: str, long_forms: bool = True) -> DataFrame:
    return _replace(df, {col: codes.gender(col, long_forms)})


def decode_product_line(df: DataFrame, col: str) -> DataFrame:
    return _replace(df, {col: codes.product_line(col)})


def normalize_country(df: DataFrame, col: str) -> DataFrame:
    return _replace(df, {col: codes.country(col)})


def category_id_of(c: str | Column) -> Column:
    """Characters 1-5 of a packed product key, with '-' turned into '_'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(F.substring(c, 1, 5), "-", "_")


def product_number_of(c: str | Column) -> Column:
    """A packed product key from character 7 on (empty when shorter)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring(c, 7, 1 << 30)


def split_product_key(df: DataFrame, col: str, cat_col: str = "cat_id") -> DataFrame:
    """Split ``XX-YY-number`` into a category id and the product number.

    The category id is inserted just before the key column.
    """
    out = []
    for c in df.columns:
        if c == col:
            out.append(category_id_of(col).alias(cat_col))
            out.append(product_number_of(col).alias(col))
        elif c != cat_col:
            out.append(F.col(c))
    return df.select(*out)


def default_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def truncate_to_date(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return _replace(df, {c: F.col(c).cast("date") for c in cols})


def parse_int_dates(df: DataFrame, cols: Iterable[str], strict: bool = False) -> DataFrame:
    return _replace(df, {c: dates.parse_yyyymmdd(c, strict) for c in cols})


def repaired_sales(sales: str, qty: str, price: str) -> Column:
    """Sales amount repaired from the original row.

    ``qty * |price|`` replaces a sales value that is NULL, not positive, or
    differs from it; a comparison with NULL counts as no difference. A
    product that does not fit an INT gives NULL.
    """
    s = F.col(sales)
    expected = F.col(qty).cast("bigint") * F.abs(F.col(price).cast("bigint"))
    bad = s.isNull() | (s <= 0) | F.coalesce(s != expected, F.lit(False))
    return F.when(bad, expected.try_cast("int")).otherwise(s)


def derived_price(sales: str, qty: str, price: str) -> Column:
    """Unit price repaired from the original row.

    A NULL or non-positive price becomes the original sales divided by the
    quantity, truncated toward zero; quantity 0 gives NULL.
    """
    s, q, p = F.col(sales), F.col(qty), F.col(price)
    quotient = F.expr(f"`{sales}` div nullif(`{qty}`, 0)").cast("int")
    return F.when(p.isNull() | (p <= 0), quotient).otherwise(p)


def repair_sales_amount(df: DataFrame, sales: str, qty: str, price: str) -> DataFrame:
    return _replace(df, {sales: repaired_sales(sales, qty, price)})


def derive_unit_price(df: DataFrame, sales: str, qty: str, price: str) -> DataFrame:
    return _replace(df, {price: derived_price(sales, qty, price)})


def repair_measures(df: DataFrame, sales: str, qty: str, price: str) -> DataFrame:
    """Both measure repairs in one projection, each reading the original row."""
    return _replace(df, {sales: repaired_sales(sales, qty, price), price: derived_price(sales, qty, price)})


def strip_key_prefix(df: DataFrame, col: str, prefix: str = "NAS") -> DataFrame:
    """Remove one leading ``prefix``, matched in any letter case."""
    c = F.col(col)
    stripped = F.when(F.upper(F.substring(c, 1, len(prefix))) == prefix.upper(), F.substring(c, len(prefix) + 1, 1 << 30))
    return _replace(df, {col: F.coalesce(stripped, c)})


def strip_key_separators(df: DataFrame, col: str, sep: str = "-") -> DataFrame:
    return _replace(df, {col: F.replace(F.col(col), F.lit(sep), F.lit(""))})


def null_future_dates(df: DataFrame, col: str, as_of: str) -> DataFrame:
    """Dates after ``as_of`` become NULL; old dates stay."""
    return _replace(df, {col: F.when(F.col(col) <= F.lit(as_of).cast("date"), F.col(col))})


def audit_stamp(df: DataFrame, run_ts: str, col: str = "dwh_create_date") -> DataFrame:
    """Add (or keep) the load stamp ``col``.

    A stamp the input already carries is kept; otherwise ``run_ts`` is used.
    """
    stamp = F.lit(run_ts).cast("timestamp_ntz")
    if col in df.columns:
        return _replace(df, {col: F.coalesce(F.col(col), stamp)})
    return df.withColumn(col, stamp)
