"""Secrets in texts: certain forms at once, weak ones only together with their complementary parts.

Passwords and tokens assigned to a name, cloud access keys and long
hexadecimal strings are reported wherever they stand. An account name, an
opaque string or a service address on its own says little. Such parts are
linked: an interval join looks within a scope of characters, and an opaque
string is reported only when both an identifier and an endpoint are near.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.spans import match_spans, span_list
from starmart.llm.tables import read_table, stored, whole_text

SCOPE = 200  # characters between parts of one credential

# Group 2 of an assignment is its value; shorter values are no secrets.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_HEAD = r"""^(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
SHORTEST_VALUE = 6
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
BASE_KINDS = ["assign", "access", "hex"]

# Parts of a credential that mean little alone.
IDENTIFIER = r"(?i)(?<![a-z0-9])(?:user(?:name)?|login|client_?id|account|access_?key_?id)[\"']? *[:=] *[\"']?[A-Za-z0-9@._-]{3,}+"
OPAQUE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{20,}+={0,2}(?![A-Za-z0-9+/_=-])"
ENDPOINT = r"(?i)(?<![a-z0-9])(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]{4,}+|(?<![a-z0-9])(?:host|endpoint|server)[\"']? *[:=] *[\"']?[A-Za-z0-9.-]{4,}+"


def _kind(spans: Column, name: str, rank: int) -> Column:
    return F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(name).alias("kind"), s["end"].alias("end"))
    )


def certain_secrets(text: Column) -> Column:
    """Assigned secrets, access keys and long hexadecimal strings of one text, by start and kind."""
    value = lambda s: F.length(F.regexp_replace(s["text"], ASSIGN_HEAD, ""))
    assigned = F.filter(match_spans(text, ASSIGN), lambda s: value(s) >= SHORTEST_VALUE)
    return F.array_sort(F.concat(_kind(assigned, "assign", 0), _kind(match_spans(text, ACCESS), "access", 1), _kind(match_spans(text, HEX), "hex", 2)))


def weak_parts(text: Column) -> Column:
    """Identifiers, opaque strings and endpoints of one text. An access key identifies the account that its secret key belongs to.

    A credential needs an opaque string, so only texts with one are searched further.
    """
    found = F.concat(
        _kind(match_spans(text, IDENTIFIER), "identifier", 0), _kind(match_spans(text, ACCESS), "identifier", 0),
        _kind(match_spans(text, OPAQUE), "secret", 3), _kind(match_spans(text, ENDPOINT), "endpoint", 0),
    )
    return F.when(text.rlike(OPAQUE), found).otherwise(F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>"))


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Opaque strings that have both an identifier and an endpoint within ``scope`` characters.

    ``parts`` has ``row``, ``start``, ``end`` and ``kind``. The interval join cuts
    every text into stretches of ``scope`` characters: a secret looks into the
    stretches it can reach, so only neighbours meet. Semi joins return each
    secret once, however many partners it has.
    """
    stretch = lambda c: F.floor(c / scope)
    secrets = parts.where(F.col("kind") == "secret").select("row", "start", "end")
    for kind in ("identifier", "endpoint"):
        near = parts.where(F.col("kind") == kind).select(
            F.col("row").alias("r"), F.col("start").alias("s"), F.col("end").alias("e"),
            F.explode(F.sequence(stretch(F.col("start")), stretch(F.col("end")))).alias("cell"),
        )
        reach = secrets.withColumn("cell", F.explode(F.sequence(stretch(F.col("start") - scope), stretch(F.col("end") + scope))))
        same = (reach["row"] == near["r"]) & (reach["cell"] == near["cell"])
        within = (near["s"] <= reach["end"] + scope) & (near["e"] >= reach["start"] - scope)
        secrets = reach.join(near, same & within, "left_semi").select("row", "start", "end").distinct()
    return secrets


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per input row: the key, the columns in ``keep`` and ``findings`` (start, rank, kind, end).

    A missing text counts as empty. Keys may be missing or repeat: every row
    gets its own number before the parts are linked. Columns not named are
    ignored, so their names cannot clash.
    """
    content = whole_text(text)
    kept = [F.struct(*keep).alias("kept_columns")] if keep else []
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("doc_id"), *kept,
        certain_secrets(content).alias("certain"), weak_parts(content).alias("weak"),
    )
    scanned = stored(scanned, "secrets")  # also fixes the row numbers
    parts = scanned.where(F.size("weak") > 0).select("row", F.inline("weak"))
    linked = link_parts(parts).groupBy("row").agg(
        F.collect_list(F.struct("start", F.lit(3).alias("rank"), F.lit("credential").alias("kind"), "end")).alias("linked")
    )
    overlaps = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    new = F.filter("linked", lambda x: ~F.exists("certain", lambda c: overlaps(x, c)))
    findings = F.when(F.col("linked").isNull(), F.col("certain")).otherwise(F.array_sort(F.concat("certain", new)))
    return scanned.join(linked, "row", "left").select("doc_id", *(["kept_columns.*"] if keep else []), findings.alias("findings"))


def redact_secrets(docs: DataFrame, placeholder: str = "[secret]") -> DataFrame:
    """The same documents with every secret in ``text`` replaced, and ``n_chars`` counted anew where it exists.

    Overlapping findings become one placeholder. A missing text stays missing.
    """
    found = scan_secrets(docs.withColumn("doc", F.struct(*[F.col(f"`{c}`") for c in docs.columns])), "text", "text", keep=["doc"])

    def cut(state, finding):
        gap = F.substring(state["text"], state["at"] + 1, F.greatest(finding["start"] - state["at"], F.lit(0)))
        new = F.when(finding["start"] >= state["at"], F.concat(gap, F.lit(placeholder))).otherwise(F.lit(""))
        return F.struct(state["text"].alias("text"), F.greatest(state["at"], finding["end"]).alias("at"), F.concat(state["out"], new).alias("out"))

    start = F.struct(F.col("doc.text").alias("text"), F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("findings", start, cut, lambda s: F.concat(s["out"], F.substring(s["text"], s["at"] + 1, F.length(s["text"]))))
    text = F.when(F.size("findings") > 0, clean).otherwise(F.col("doc.text"))
    result = found.select("doc.*", text.alias("__redacted"))
    new = {"text": F.col("__redacted")} | ({"n_chars": F.length("__redacted").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return result.withColumns(new).select(*[F.col(f"`{c}`") for c in docs.columns])


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    of_kind = lambda name: F.size(F.filter("findings", lambda f: f["kind"] == name)).cast("long")
    base = F.filter("findings", lambda f: f["rank"] < len(BASE_KINDS))
    return found.select(
        "doc_id",
        *[of_kind(name).alias(f"n_{name}") for name in [*BASE_KINDS, "credential"]],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("findings")).alias("spans"),
    )
