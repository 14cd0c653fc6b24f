"""Positions of regular-expression matches, computed with built-in functions only.

Spark's regular-expression functions return matched texts but not where they
are. Splitting the text at the same expression gives the gaps between the
matches, and running sums over gap and match lengths give code-point offsets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.tables import let

# Characters kept from the gap on either side of a match, for context words.
CONTEXT_CHARS = 48

# Running sums are taken in blocks, so that texts with very many matches stay cheap.
_BLOCK = 256

_SPANS = "array<struct<start:int,end:int,text:string,before:string,after:string>>"


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with ``start``, ``end`` (exclusive), ``text``, ``before`` and ``after``.

    Offsets count code points. A text without a match gives an empty array.
    """
    none = F.array().cast(_SPANS)

    def step(state, piece):
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        span = F.struct(
            start.alias("start"), end.alias("end"), piece["hit"].alias("text"),
            F.right(piece["gap"], F.lit(CONTEXT_CHARS)).alias("before"), F.left(piece["next"], F.lit(CONTEXT_CHARS)).alias("after"),
        )
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    def block(state, pieces):
        inner = F.aggregate(pieces, F.struct(state["at"].alias("at"), none.alias("out")), step)
        return let(inner, lambda x: F.struct(x["at"].alias("at"), F.concat(state["out"], F.array(x["out"])).alias("out")))

    def located(parts):
        pieces = F.transform(
            parts["hits"],
            lambda hit, i: F.struct(F.get(parts["gaps"], i).alias("gap"), hit.alias("hit"), F.get(parts["gaps"], i + 1).alias("next")),
        )
        blocks = let(pieces, lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(_BLOCK)), lambda i: F.slice(p, i, F.lit(_BLOCK))))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("out"))
        return F.flatten(F.aggregate(blocks, start, block)["out"])

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"), F.split(text, pattern, -1).alias("gaps"))
    return F.when(text.rlike(pattern), let(parts, located)).otherwise(none)


def span_list(findings: Column) -> Column:
    """``kind:start:end`` of every finding, comma-joined in the array's order."""
    return F.array_join(
        F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ","
    )
