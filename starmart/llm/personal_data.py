"""Personal data in texts: expressions propose spans, checksums confirm them, context words adjust their score.

Everything runs on Spark's built-in functions. E-mail addresses, IP addresses,
payment cards and international phone numbers are always reported when they
have the right form. Bank accounts need a valid checksum, and social security
numbers, whose form is common in harmless numbers, need a context word nearby.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.spans import match_spans, span_list
from starmart.llm.tables import let, read_table, whole_text


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _octets_in_range(text: Column) -> Column:
    """Whether every part is at most 255; leading zeros do not count."""
    number = lambda part: F.ltrim(part, F.lit("0"))
    return F.forall(F.split(text, r"\."), lambda part: (F.length(number(part)) <= 3) & (F.lpad(number(part), 3, "0") <= "255"))


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""

    def value(digit, i):
        doubled = digit.cast("int") * (1 + i % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda total, x: total + x) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an international bank account number, without spaces, passes the mod-97 checksum."""

    def step(rest, char):
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97).cast("int")

    moved = F.concat(F.substring(account, 5, 64), F.left(account, F.lit(4)))
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _card_valid(text: Column) -> Column:
    return let(_digits(text), lambda d: F.when(F.length(d).between(14, 19), luhn_valid(d)).otherwise(F.lit(False)))


def _ssn_valid(text: Column) -> Column:
    return ~text.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans and ``valid`` confirms a matched text. A match
    scores ``score``, plus 0.2 if a ``context`` word is near; it is reported
    from ``REPORTED`` on.
    """

    name: str
    pattern: str
    valid: object
    score: float
    context: str


REPORTED = 0.5
CONTEXT_BONUS = 0.2

# Length of an international bank account number, by country code.
ACCOUNT_CHARS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE IM JE GG ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GF GP GQ KM MC MG MQ NC PF PM RE SM IT TD TF WF YT GR MR", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{chars - 4}}}" for chars, codes in ACCOUNT_CHARS.items())

# Possessive quantifiers and look-behinds leave the matches as they are but never try a long run of characters twice.
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None, 0.8, "mail|contact|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _octets_in_range, 0.6, r"\bip\b|address|server|host|login"),
    Kind("card", r"(?<![0-9])[0-9](?:[ -]?[0-9]){13,}+", _card_valid, 0.7, "card|visa|master|amex|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][ ().0-9-]*[ ().0-9-][0-9]", lambda t: F.length(_digits(t)).between(10, 15), 0.7, "phone|tel|call|mobile|fax|telefon|m[oó]vil"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])", lambda t: mod97_valid(F.replace(t, F.lit(" "), F.lit(""))), 0.7, "iban|account|bank|konto|cuenta|compte"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _ssn_valid, 0.4, r"\bssn\b|social security"),
]
BASE_KINDS = ["email", "ip", "card", "phone"]


def _findings_of(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed matches of one kind that score high enough."""

    def finding(span):
        near = F.lower(F.concat_ws(" ", span["before"], span["after"])).rlike(kind.context)
        score = F.round(F.lit(kind.score) + F.when(near, F.lit(CONTEXT_BONUS)).otherwise(F.lit(0.0)), 2)
        return F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), span["end"].alias("end"), score.alias("score"))

    spans = match_spans(text, kind.pattern)
    if kind.valid is not None:
        spans = F.filter(spans, lambda span: kind.valid(span["text"]))
    return F.filter(F.transform(spans, finding), lambda f: f["score"] >= REPORTED)


def find_personal_data(text: Column) -> Column:
    """All findings in a text, as an array of (start, rank, kind, end, score) by start and then by kind.

    Offsets count code points, the end is exclusive. An empty text has no findings.
    """
    return F.array_sort(F.concat(*[_findings_of(text, kind, i) for i, kind in enumerate(KINDS)]))


def scan_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key and its ``findings``.

    A missing text counts as empty. Keys may be missing or repeat: every row is
    scanned for itself. Other columns are ignored, so their names cannot clash.
    """
    return docs.select(F.col(key).alias("doc_id"), find_personal_data(whole_text(text)).alias("findings"))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and the highest score of personal data in every document."""
    found = scan_personal_data(read_table(spark, folder, "documents"))
    of_kind = lambda name: F.size(F.filter("findings", lambda f: f["kind"] == name)).cast("long")
    base = F.filter("findings", lambda f: f["rank"] < len(BASE_KINDS))
    return found.select(
        "doc_id",
        *[of_kind(name).alias(f"n_{name}") for name in BASE_KINDS],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("findings")).alias("spans"),
        F.array_max(F.transform("findings", lambda f: f["score"])).alias("max_score"),
    )
