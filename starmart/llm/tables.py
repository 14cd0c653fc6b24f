"""Reading the corpus tables and storing intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import shared_folder

# White space that separates words, besides the space itself: tab, line feed, vertical tab, form feed, carriage return.
OTHER_GAPS = "\t\n\x0b\f\r"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a re-computation,
    and values such as generated row ids stay the same from then on. Each call
    takes a new folder, which lives as long as the shared folder's own clean-up
    lets it.
    """
    path = f"{shared_folder(df.sparkSession)}/corpus-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, with a missing one read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The text's words as an array: runs of anything but the six separating characters.

    Turning every separator into a space first lets Spark split at a plain
    character, which is about twice as fast as at an expression.
    """
    for gap in OTHER_GAPS:
        text = F.replace(text, F.lit(gap), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")
