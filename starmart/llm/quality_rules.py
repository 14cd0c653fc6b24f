"""Quality rules per document and per host.

Rules count failures of single documents. A host's failure rate is then
shrunk toward the rate of all hosts with a Beta prior fitted to the hosts
themselves, so that a host with a handful of documents is not condemned on
little evidence. Documents of a condemned host go, whatever their own counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import let, read_table, stored, whole_text, words_of

WINDOW = 5  # words in a repeated window
MIN_WORDS = 10
MAX_REPEAT_PCT = 20  # percent of words in repeated windows
MAX_SYMBOLS_PCT = 30  # symbols per hundred words
MAX_DUP_LINES_PCT = 30  # repeated lines per hundred lines with a word
HOST_LIMIT = 0.5  # a host goes when its shrunk failure rate is above this

RULES = ["too_short", "repeats_words", "repeats_lines", "symbols"]


def _repeat_words(words: Column) -> Column:
    """Words covered by a five-word window that occurs twice or more in the array.

    Windows are compared by 64-bit hash within one document. Only documents
    with a repeated hash pay for the sort that finds the windows' places.
    """

    def covered(hashes):
        places = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(p):
            same = lambda x, j: F.coalesce(F.get(p, j)["h"] == x["h"], F.lit(False))
            hits = F.filter(p, lambda x, j: same(x, j + 1) | (F.when(j > 0, same(x, j - 1)).otherwise(F.lit(False))))
            return F.array_sort(F.transform(hits, lambda x: x["i"]))

        def count(starts):
            steps = F.transform(starts, lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - s, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

        heavy = let(let(places, repeated), count)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), heavy).otherwise(F.lit(0).cast("long"))

    def hashed(w):
        window = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), window)

    return F.when(F.size(words) > WINDOW, let(let(words, hashed), covered)).otherwise(F.lit(0).cast("long"))


def rule_counts(text: Column) -> Column:
    """One struct per text: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words (all long)."""

    def counts(x):
        words, lines = x["words"], x["lines"]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            x["n_symbols"].alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"),
        )

    parts = F.struct(
        words_of(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    return let(parts, counts)


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per input row: the key, all counts, the failed rules, the host's shrunk failure rate and the verdict.

    A missing text counts as empty and fails for being too short. Rows without
    a host are judged together as one host. Repeated rows are judged one by
    one. Other columns of ``docs`` are ignored, so their names cannot clash. An
    empty table gives an empty result.
    """
    measured = docs.select(
        F.col(key).alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), rule_counts(whole_text(text)).alias("c")
    ).select("doc_id", "host", "c.*")
    words = F.col("n_words")
    judged = measured.withColumns({
        "too_short": words < MIN_WORDS,
        "repeats_words": 100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * words,
        "repeats_lines": 100 * F.col("n_dup_lines") > MAX_DUP_LINES_PCT * F.col("n_lines"),
        "symbols": 100 * F.col("n_symbols") > MAX_SYMBOLS_PCT * words,
    }).withColumn("base_failed", F.col("too_short") | F.col("repeats_words"))
    judged = stored(judged, "rule-counts")
    rates = host_rates(judged)
    failed = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]), lambda r: r.isNotNull())
    return (
        judged.join(rates.select("host", "host_rate"), "host", "left")
        .withColumn("failed_rules", failed)
        .withColumn("kept", (F.size("failed_rules") == 0) & (F.coalesce("host_rate", F.lit(0.0)) <= HOST_LIMIT))
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """Failure rate per host, shrunk with an empirical Beta prior.

    The prior's mean is the mean of the hosts' rates and its strength follows
    from their variance (method of moments), held between 2 and 1,000
    pseudo-documents.
    """
    failed = F.greatest(*[F.col(r).cast("int") for r in RULES])
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(failed).alias("failures"))
    rate = F.col("failures") / F.col("n")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("var"), F.avg(1 / F.col("n")).alias("inv_n"))
    spread = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("var") - spread * F.col("inv_n"), F.lit(1e-9))  # without the sampling noise of small hosts
    strength = F.least(F.greatest(spread / between - 1, F.lit(2.0)), F.lit(1000.0))
    prior = prior.select("mean", strength.alias("strength"))
    # The prior is a single row.
    return hosts.join(F.broadcast(prior)).withColumn(
        "host_rate", (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    )


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the verdict for every document."""
    return judge_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules", "host_rate"
    )
