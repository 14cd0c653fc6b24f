"""Removing long word sequences from all places but the first."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import batch_of, text_chunks, word_hashes
from starmart.llm.repeats import Symbols, covered, repeated_windows, text_key, unpacked
from starmart.llm.tables import let, read_table, whole_text, words_of

WORDS = 20  # shortest sequence that counts as repeated


def remove_repeated_words(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WORDS, with_text: bool = False) -> DataFrame:
    """Remove every word covered by ``width`` consecutive words that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one. One
    row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_sha256`` of the words that stay, joined by one space; ``with_text``
    adds these as ``kept`` (null where all words stay). Missing texts count as
    empty. Rows that share an id and a text keep the same words, since neither is
    earlier; rows without an id count as one last document. Other columns are
    ignored.
    """
    symbols = Symbols(word_hashes, width, (max(1, width // 4), width), first_stays=True)
    schema = "id long, tag int, n_removed long, kept_sha256 string" + ", kept string" * with_text

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, "content"):
            removed, kept = [], []
            for content, ranges in zip(unpacked(part["content"]), part["ranges"].to_pylist()):
                words = [w for w in content.as_py().translate(_GAPS).split(" ") if w]
                gone = covered(len(words), ranges, width)
                removed.append(int(gone.sum()))
                kept.append(" ".join(w for w, g in zip(words, gone.tolist()) if not g))
            columns = {
                "id": (part["id"], pa.int64()), "tag": (part["tag"], pa.int32()), "n_removed": (removed, pa.int64()),
                "kept_sha256": ([hashlib.sha256(k.encode()).hexdigest() for k in kept], pa.string()), "kept": (kept, pa.string()),
            }
            yield batch_of({c: v for c, v in columns.items() if c != "kept" or with_text})

    changed = repeated_windows(docs, symbols, key, text).mapInArrow(remove, schema).dropDuplicates(["id", "tag"])
    count = let(words_of(whole_text(text)), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.sha2(F.array_join(w, " "), 256).alias("whole")))
    whole = docs.select(F.col(key).alias("doc_id"), *text_key(key, text), count.alias("c")).select("doc_id", "id", "tag", "c.*")
    return whole.join(changed, ["id", "tag"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"), *["kept"] * with_text,
    )


_GAPS = str.maketrans("\t\n\x0b\f\r", "     ")


def run_word_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without sequences of 20 words that occur earlier."""
    return remove_repeated_words(read_table(spark, folder, "documents"))
