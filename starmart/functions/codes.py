"""Code maps that turn raw source codes into business labels.

Every decoder trims spaces and upper-cases the raw value before looking it
up, so ``' s'``, ``'S'`` and ``'s '`` all decode the same way.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# Marital status codes of the CRM customer extract.
MARITAL_STATUS = {"S": "Single", "M": "Married"}

# Gender codes, short and long forms, as both source systems spell them.
GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# Gender codes accepted when long forms are switched off (older CRM rule).
GENDER_SHORT = {"F": "Female", "M": "Male"}

# Product line codes of the CRM product extract.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# Country codes that are expanded to a country name; other values pass through.
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: str | Column, mapping: Mapping[str, str], default: str | Column = NOT_AVAILABLE) -> Column:
    """Look up ``upper(trim(c))`` in ``mapping``; anything else gives ``default``.

    Several codes with one label are folded into a single ``isin`` branch.
    """
    norm = F.upper(F.trim(_col(c)))
    labels: dict[str, list[str]] = {}
    for code, label in mapping.items():
        labels.setdefault(label, []).append(code)
    expr = None
    for label, codes in labels.items():
        cond = norm == codes[0] if len(codes) == 1 else norm.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    default_col = default if isinstance(default, Column) else F.lit(default)
    return default_col if expr is None else expr.otherwise(default_col)


def marital_status(c: str | Column) -> Column:
    return decode(c, MARITAL_STATUS)


def gender(c: str | Column, long_forms: bool = True) -> Column:
    return decode(c, GENDER if long_forms else GENDER_SHORT)


def product_line(c: str | Column) -> Column:
    return decode(c, PRODUCT_LINE)


def country(c: str | Column) -> Column:
    """Expand country codes; blank or NULL gives ``n/a``; others pass through trimmed."""
    trimmed = F.trim(_col(c))
    passthrough = F.when(trimmed.isNull() | (trimmed == ""), F.lit(NOT_AVAILABLE)).otherwise(trimmed)
    return decode(c, COUNTRY, default=passthrough)
