"""The language of documents, by how briefly each language's model would encode their text.

A model is a context tree over bytes: how often each byte followed each string
of up to ORDER bytes in texts of the language. As in prediction by partial
matching, a byte is coded after its longest known context, and an escape to the
next shorter one is paid for where it is new there (method C: a context with n
bytes, d of them different, gives a byte seen k times the chance k / (n + d) and
the escape d / (n + d)). The counts stay as they were learnt while texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import batch_of, text_chunks
from starmart.llm.tables import read_table, whole_text

ORDER = 4
FOLDS = 5  # one of so many documents is held out from learning
SAMPLE_TEXTS = 8_000  # about so many documents are learnt from, in equal shares by language
LANGUAGES = 100  # learnt at most, the most frequent ones
UNKNOWN = "und"
_WINDOW = 1_000_000  # bytes handled at once


def contexts(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows over all bytes of the texts: the text that each byte is in, and the byte with the ORDER before it as one number.

    The byte itself is the number's lowest. Before a text's start there are zeros.
    """
    data = np.frombuffer(b"".join(text.cast(pa.binary()).to_pylist()), np.uint8)
    ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64))
    for a in range(0, len(data), _WINDOW):
        places = np.arange(a, min(a + _WINDOW, len(data)))
        owner = np.searchsorted(ends, places, "right")
        since = places - np.concatenate([[0], ends])[owner]
        grams = np.zeros(len(places), np.int64)
        for back in range(ORDER + 1):
            grams |= np.where(since >= back, data[places - back], 0).astype(np.int64) << 8 * back
        yield owner, grams


def learnt_grams(texts: DataFrame) -> DataFrame:
    """How often each byte followed each context of ORDER bytes: ``lang``, ``gram`` and ``times``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            langs = part["lang"].dictionary_encode()
            which = langs.indices.to_numpy(zero_copy_only=False)
            for owner, grams in contexts(part["text"]):
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    found, times = np.unique(grams[which[owner] == i], return_counts=True)
                    yield batch_of({"lang": ([lang] * len(found), pa.string()), "gram": (found, pa.int64()), "times": (times, pa.int64())})

    return texts.select("lang", "text").mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))


class ContextTrees:
    """The context trees of all languages, one table per context length.

    A table has the known strings in order and, per language, how many bits the
    last byte costs after the rest of the string, and what the escape costs.
    """

    def __init__(self, languages: list[str], language: np.ndarray, grams: np.ndarray, times: np.ndarray):
        self.languages = languages
        self.levels = []
        for length in range(ORDER + 1):
            strings, row = np.unique(grams & (1 << 8 * (length + 1)) - 1, return_inverse=True)
            counts = np.zeros((len(strings), len(languages)))
            np.add.at(counts, (row, language), times)
            befores, context = np.unique(strings >> 8, return_inverse=True)
            seen, different = np.zeros((2, len(befores), len(languages)))
            np.add.at(seen, context, counts)
            np.add.at(different, context, counts > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                cost = np.log2((seen + different)[context] / counts)  # infinite where the byte is new
                escape = np.where(seen > 0, np.log2((seen + different) / different), 0.0)
            self.levels.append((strings, cost, befores, escape))
        self.known = self.levels[ORDER][0]
        self.known_bits = self._walk(self.known)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """The cost of each gram's last byte in each language."""
        at = np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)
        total = self.known_bits[at]
        new = self.known[at] != grams
        total[new] = self._walk(grams[new])
        return total

    def _walk(self, grams: np.ndarray) -> np.ndarray:
        """The costs from the longest context that each language knows down to the one in which it has seen the byte."""
        total = np.zeros((len(grams), len(self.languages)))
        open_ = np.ones(total.shape, bool)
        for length in range(ORDER, -1, -1):
            strings, cost, befores, escape = self.levels[length]
            string = grams & (1 << 8 * (length + 1)) - 1
            at = np.minimum(np.searchsorted(strings, string), len(strings) - 1)
            here = np.where((strings[at] == string)[:, None], cost[at], np.inf)
            before = np.minimum(np.searchsorted(befores, string >> 8), len(befores) - 1)
            leave = np.where((befores[before] == string >> 8)[:, None], escape[before], 0.0)
            coded = open_ & np.isfinite(here)
            total += np.where(coded, here, np.where(open_, leave, 0.0))
            open_ &= ~coded
        return total + 8.0 * open_  # a byte that the language never had


def code_lengths(text: pa.Array, trees: ContextTrees) -> np.ndarray:
    """Bits that each text takes in each language. Strings that occur often are looked up once per window."""
    total = np.zeros((len(text), len(trees.languages)))
    for owner, grams in contexts(text):
        which, different = pd.factorize(grams)
        costs = trees.bits(different)
        first = owner[0]
        for i, cost in enumerate(costs.T):
            sums = np.bincount(owner - first, cost[which])
            total[first : first + len(sums), i] += sums
    return total


def training_sample(docs: DataFrame, size: int = SAMPLE_TEXTS) -> DataFrame:
    """About ``size`` documents in equal shares of each ``lang``, all of a language that has fewer.

    A hash of ``doc_id`` and text picks them evenly from the whole table. Only
    the LANGUAGES most frequent languages are learnt, so their list can be broadcast.
    """
    counts = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    rates = docs.sparkSession.createDataFrame([(lang, size / len(counts) / n) for lang, n in counts], "lang string, rate double")
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(1 << 30)
    return docs.join(F.broadcast(rates), "lang").where(place < F.col("rate")).select("lang", "text")


def identify_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", size: int = SAMPLE_TEXTS) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the chance of the language among those known.

    Models are learnt from documents with a text and a language, but for one
    fold out of FOLDS by a checksum of the key. Texts are compared in lower case.
    A text that is missing or without a letter gets ``und`` and score 0, and so does
    every document if nothing can be learnt. Of equally likely languages the
    first by name counts. Rows without a key are held out, repeated rows each count.
    """
    fold = F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(FOLDS))
    rows = docs.select(
        F.col(key).alias("doc_id"), (fold == 0).alias("held_out"), F.col(lang).cast("string").alias("lang"), F.lower(whole_text(text)).alias("text")
    )
    known = rows.where(~F.col("held_out") & F.col("lang").isNotNull() & (F.col("text") != ""))
    grams = learnt_grams(training_sample(known, size)).toPandas()  # bounded by the sample
    languages = sorted(grams["lang"].unique())
    trees = ContextTrees(languages, np.searchsorted(languages, grams["lang"]), grams["gram"].to_numpy(), grams["times"].to_numpy()) if languages else None
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            best, score = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
            if shared.value:
                bits = code_lengths(part["text"], shared.value)
                readable = part["readable"].to_numpy(zero_copy_only=False)
                best[readable] = np.array(shared.value.languages, object)[bits.argmin(1)][readable]
                score[readable] = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)[readable]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["held_out"], pa.array(best, pa.string()), pa.array(score)], ["doc_id", "held_out", "lang_pred", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    readable = F.col("text").rlike(r"\p{L}").alias("readable")
    return rows.select("doc_id", "held_out", "text", readable).mapInArrow(predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, folder, "documents"))
