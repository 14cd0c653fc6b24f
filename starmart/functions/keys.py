"""Business-key normalization and hash surrogate keys.

Surrogate keys are the upper-case hex MD5 of the UTF-16LE bytes of the
business key text, so they are row-local expressions: no global numbering,
no shuffle, and the same key on every rerun.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator written between the parts of a hashed business key.
KEY_SEPARATOR = "||"

# Text hashed (one byte per character) for the unknown member of every dimension.
UNKNOWN_TEXT = "n/a"

# Upper-case hex MD5 of the ASCII text 'n/a': the unknown member's key.
UNKNOWN_KEY = "274B68192B056E268F128FF63BFCD4A4"

# Open end of a validity interval.
OPEN_END_DATE = "9999-12-31"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_key(c: str | Column) -> Column:
    """Comparison form of a string key: upper case, trailing spaces removed.

    Source systems compare text ignoring trailing padding and case, so every
    string join and every product history uses this form.
    """
    return F.upper(F.rtrim(_col(c)))


def hex_md5(text: Column, encoding: str = "UTF-16LE") -> Column:
    return F.upper(F.md5(F.encode(text, encoding)))


def hash_key(key: str | Column, *more: str | Column, encoding: str = "UTF-16LE") -> Column:
    """Hash ``upper(trim(key))``, the separator and any further parts.

    NULL parts count as empty text, so a NULL key still yields a key.
    """
    parts: list[Column] = [F.upper(F.trim(_col(key))), F.lit(KEY_SEPARATOR)]
    parts.extend(_col(p) for p in more)
    return hex_md5(F.concat_ws("", *parts), encoding)


def versioned_hash_key(key: str | Column, start: str | Column, encoding: str = "UTF-16LE") -> Column:
    """Hash of a key and the version's start date as ``yyyy-MM-dd``."""
    return hash_key(key, F.date_format(_col(start), "yyyy-MM-dd"), encoding=encoding)


def unknown_key() -> Column:
    return F.lit(UNKNOWN_KEY)
