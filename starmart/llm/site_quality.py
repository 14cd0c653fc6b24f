"""Quality and toxicity of documents, judged by their text and by the site they come from.

A logistic regression gives each document's own evidence: from rates that tell
prose from junk for quality, from the words themselves for toxicity. Labels are then
pooled by host and by section of the host: each section's rate is shrunk toward
its host's and each host's toward the overall rate, the more the fewer labels
it has. The section's rate replaces the overall one as the prior of the
document's evidence.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.quality_rules import rule_counts
from starmart.llm.tables import let, read_table, stored, whole_text

KEEP_FROM = 0.5  # probability of good quality
TOXIC_FROM = 0.5  # probability of toxic content
LABELLED_TEXTS = 50_000  # the text models are fitted to about so many
TERMS = 30_000  # words and beginnings of words that toxicity is read from
STEM_CHARS = 5  # beginnings of longer words count too, so that inflected forms share what was learnt

FEATURES = ["log_words", "word_chars", "symbols", "dup_lines", "repeat_words", "capitals", "exclamations", "pipes", "digits", "stops"]


def text_features(text: Column) -> Column:
    """A struct of rates that tell prose from junk; all are 0 for an empty text except ``log_words``, which is then 0 too."""
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    single = lambda char: (F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))).cast("double")
    return F.struct(
        rule_counts(text).alias("c"), F.length(text).alias("chars"), count(r"\p{Lu}").alias("capitals"), single("!").alias("exclamations"),
        single("|").alias("pipes"), count("[0-9]").alias("digits"), (single(".") + single("?")).alias("stops"),
    )


def _rates(f: str) -> list[Column]:
    words, lines, chars = (F.greatest(F.col(f"{f}.{c}"), F.lit(1)) for c in ("c.n_words", "c.n_lines", "chars"))
    return [
        F.log1p(f"{f}.c.n_words").alias("log_words"), (F.col(f"{f}.c.word_chars") / words).alias("word_chars"),
        (F.col(f"{f}.c.n_symbols") / words).alias("symbols"), (F.col(f"{f}.c.n_dup_lines") / lines).alias("dup_lines"),
        (F.col(f"{f}.c.n_repeat_words") / words).alias("repeat_words"), (F.col(f"{f}.capitals") / chars).alias("capitals"),
        (F.col(f"{f}.exclamations") / words).alias("exclamations"), (F.col(f"{f}.pipes") / words).alias("pipes"),
        (F.col(f"{f}.digits") / chars).alias("digits"), (F.col(f"{f}.stops") / words).alias("stops"),
    ]


def text_terms(text: Column) -> Column:
    """The text's words in lower case and the beginnings of its longer words; these can repeat."""
    stem = lambda w: F.concat(F.left(w, F.lit(STEM_CHARS)), F.lit("-"))
    with_stems = lambda words: F.concat(words, F.transform(F.filter(words, lambda w: F.length(w) > STEM_CHARS), stem))
    return let(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{M}]+")), with_stems)


def weight_of(terms: Column, weights: dict[str, float]) -> Column:
    """The sum of the weights of all terms that occur, each counted once."""
    known = F.array_intersect(terms, F.lit(list(weights)))
    table = F.create_map(*[F.lit(x) for item in weights.items() for x in item])
    return F.aggregate(known, F.lit(0.0), lambda total, term: total + table[term])


def telling_terms(texts: DataFrame, trait: str, count: int = TERMS) -> list[str]:
    """The terms whose texts have the trait most unusually often or seldom, by standard deviations from the overall rate."""
    rate = F.lit(texts.agg(F.avg(trait)).first()[0])
    terms = texts.select(F.explode("terms").alias("term"), trait).where("term != ''").groupBy("term").agg(F.count("*").alias("n"), F.sum(trait).alias("with"))
    surprise = F.abs(F.col("with") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate) + 1)
    return [r["term"] for r in terms.orderBy(surprise.desc(), "term").limit(count).collect()]


def pooled_rates(labelled: DataFrame) -> DataFrame:
    """Share of documents with the trait marked in ``good``, per ``host`` and ``section``, shrunk level by level.

    The strength of each prior, in labels, is fitted from how much the groups
    of a level differ beyond sampling noise (method of moments).
    """
    sections = labelled.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    hosts = sections.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))

    def strength(rate: Column, n: Column) -> Column:
        spread = F.avg(rate) * (1 - F.avg(rate))
        between = F.coalesce(F.var_samp(rate), F.lit(0.0)) - spread * F.avg(1 / n)
        return F.least(F.greatest(spread / F.greatest(between, F.lit(1e-9)) - 1, F.lit(2.0)), F.lit(1000.0))

    overall = hosts.agg(
        ((F.sum("host_good") + 1) / (F.sum("host_n") + 2)).alias("overall"), strength(F.col("host_good") / F.col("host_n"), F.col("host_n")).alias("host_strength")
    )
    within = sections.agg(strength(F.col("good") / F.col("n"), F.col("n")).alias("section_strength"))
    # Both are single rows.
    hosts = hosts.join(F.broadcast(overall)).join(F.broadcast(within)).withColumn(
        "host_rate", (F.col("host_good") + F.col("overall") * F.col("host_strength")) / (F.col("host_n") + F.col("host_strength"))
    )
    return sections.join(hosts, "host").select(
        "host", "section", "overall", "host_rate",
        ((F.col("good") + F.col("host_rate") * F.col("section_strength")) / (F.col("n") + F.col("section_strength"))).alias("section_rate"),
    )


def _fitted(texts: DataFrame, trait: str, model: LogisticRegression) -> LogisticRegressionModel | None:
    """The model fitted to the texts with a mark for the trait, or None unless both marks occur."""
    kinds = texts.agg(F.min(trait).alias("low"), F.max(trait).alias("high")).first()
    if kinds["low"] != 0 or kinds["high"] != 1:
        return None
    return model.setLabelCol(trait).fit(texts.where(F.col(trait).isNotNull()))


def _with_chances(scored: DataFrame, sites: DataFrame, trait: str) -> DataFrame:
    """``scored`` with the chances that a document has a trait: ``{trait}_own``, ``{trait}_host``, ``{trait}_section`` and, pooled, ``{trait}_all``.

    ``scored`` has the text's evidence as ``{trait}_evidence``, ``sites`` marks labelled documents with 0 or 1.
    """
    rates = stored(pooled_rates(sites.where(F.col(trait).isNotNull()).withColumn("good", F.col(trait))), f"{trait}-sites")
    overall = rates.agg(F.first("overall").alias("base"))
    logit = lambda p: F.log(p / (1 - p))
    chance = lambda z: 1 / (1 + F.exp(-z))
    known = scored.join(rates.drop("overall"), ["host", "section"], "left").join(F.broadcast(overall))
    host_rate, section_rate = (F.coalesce(F.col(c), F.col("base")) for c in ("host_rate", "section_rate"))
    evidence = F.col(f"{trait}_evidence")
    return known.select(
        *scored.columns, chance(evidence).alias(f"{trait}_own"), host_rate.alias(f"{trait}_host"), section_rate.alias(f"{trait}_section"),
        chance(evidence + logit(section_rate) - logit(F.col("base"))).alias(f"{trait}_all"),
    )


def score_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", section: str = "lang") -> DataFrame:
    """One row per document: own probability, host and section rates, pooled probability ``quality`` and ``kept``, then ``toxicity`` and ``toxic``.

    ``labels`` has the key, ``quality`` (0 or 1) and, if known, ``toxic`` (0 or
    1); missing labels and repeated label rows are ignored. The text models are
    fitted to about LABELLED_TEXTS documents, picked by a hash of the key; sites
    are judged by all labels. Missing texts count as empty, missing hosts and
    sections as a group of their own. Without labels of both kinds there is nothing
    to learn: every document is then kept with quality 0.5, or its toxicity and
    the verdict on it are missing.
    """
    rows = docs.select(
        F.col(key).alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.coalesce(F.col(section).cast("string"), F.lit("")).alias("section"), whole_text(text).alias("text"),
    )
    mark = lambda c: F.max(F.when(F.col(c).isin(0, 1), F.col(c))).cast("double") if c in labels.columns else F.lit(None).cast("double")
    marks = stored(labels.groupBy(F.col(key).alias("doc_id")).agg(mark("quality").alias("quality"), mark("toxic").alias("toxicity")), "quality-marks")
    share = F.lit(LABELLED_TEXTS / max(1, marks.count()))
    picked = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30) < share)

    picked = rows.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    read = picked.select("quality", "toxicity", text_features(F.col("text")).alias("f"), F.array_distinct(text_terms(F.col("text"))).alias("terms"))
    learnt = stored(read.select("quality", "toxicity", *_rates("f"), "terms"), "quality-learnt")
    as_vector = VectorAssembler(inputCols=FEATURES, outputCol="rates")
    by_rates = _fitted(as_vector.transform(learnt), "quality", LogisticRegression(featuresCol="rates", maxIter=30, regParam=1e-3))
    evidence = {}
    if by_rates:
        evidence["quality"] = sum((F.col(c) * float(w) for c, w in zip(FEATURES, by_rates.coefficients)), F.lit(by_rates.intercept))
    toxic = learnt.where("toxicity IS NOT NULL")
    words = telling_terms(toxic, "toxicity") if toxic.where("toxicity = 1").limit(1).count() else []
    if words:
        counter = CountVectorizerModel.from_vocabulary(words, inputCol="terms", outputCol="words", binary=True)
        # Few words are toxic: an L1 penalty leaves all others without weight.
        by_words = _fitted(
            stored(counter.transform(toxic).select("words", "toxicity"), "quality-words"), "toxicity",
            LogisticRegression(featuresCol="words", maxIter=50, regParam=3e-4, elasticNetParam=1.0, standardization=False),
        )
        if by_words:
            weights = {w: float(c) for w, c in zip(words, by_words.coefficients.toArray()) if c}
            evidence["toxicity"] = F.lit(by_words.intercept) + (weight_of(text_terms(F.col("text")), weights) if weights else 0.0)
    scored = rows.select("doc_id", "host", "section", "text", text_features(F.col("text")).alias("f")).select("doc_id", "host", "section", "text", *_rates("f"))
    scored = scored.select("doc_id", "host", "section", *[e.alias(f"{trait}_evidence") for trait, e in evidence.items()])
    sites = rows.select("doc_id", "host", "section").join(marks, "doc_id")
    for trait in evidence:
        scored = _with_chances(scored, sites, trait)
    known = lambda column, otherwise: F.col(column) if column in scored.columns else F.lit(otherwise).cast("double")
    quality, toxicity = known("quality_all", 0.5), known("toxicity_all", None)
    return scored.select(
        "doc_id", known("quality_own", 0.5).alias("own_quality"), known("quality_host", 0.5).alias("host_rate"), known("quality_section", 0.5).alias("section_rate"),
        quality.alias("quality"), (quality >= KEEP_FROM).alias("kept"), toxicity.alias("toxicity"), (toxicity >= TOXIC_FROM).alias("toxic"),
    )


def run_site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled quality and toxicity of every document."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
