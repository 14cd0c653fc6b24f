"""Removing long byte strings that occur anywhere else in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import batch_of, mixed, text_chunks
from starmart.llm.repeats import Symbols, covered, repeated_windows, text_key, unpacked
from starmart.llm.tables import read_table, whole_text

BYTES = 400  # shortest string that counts as repeated

_values = mixed(np.arange(1, 257, dtype=np.uint64))


def read_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each as a 64-bit symbol."""
    raw = texts.cast(pa.large_binary())
    _, offsets, data = raw.buffers()
    offsets = np.frombuffer(offsets, np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return _values[data], offsets - offsets[0]


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = BYTES, with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``width`` bytes that also starts anywhere else, in any document or the same.

    One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_sha256`` of the bytes that stay;
    ``with_text`` adds these as ``kept`` (binary; null where all of the text
    stays). Missing texts count as empty. Repeated rows are copies of each other
    like any two documents. Other columns are ignored.
    """
    symbols = Symbols(read_bytes, width, (max(1, width * 5 // 8), max(1, width * 19 // 20), width), first_stays=False)
    schema = "id long, tag int, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, "content"):
            removed, spans, digests, kept = [], [], [], []
            for content, ranges in zip(unpacked(part["content"]).cast(pa.binary()), part["ranges"].to_pylist()):
                data = np.frombuffer(content.as_buffer(), np.uint8)
                gone = covered(len(data), ranges, width)
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                kept.append(data[~gone].tobytes())
                digests.append(hashlib.sha256(kept[-1]).hexdigest())
            columns = {
                "id": (part["id"], pa.int64()), "tag": (part["tag"], pa.int32()), "n_removed": (removed, pa.int64()),
                "n_spans": (spans, pa.int64()), "kept_sha256": (digests, pa.string()), "kept": (kept, pa.binary()),
            }
            yield batch_of({c: v for c, v in columns.items() if c != "kept" or with_text})

    changed = repeated_windows(docs, symbols, key, text).mapInArrow(remove, schema).dropDuplicates(["id", "tag"])
    content = whole_text(text)
    whole = docs.select(F.col(key).alias("doc_id"), *text_key(key, text), F.octet_length(content).cast("long").alias("n_bytes"), F.sha2(content, 256).alias("whole"))
    none = F.lit(0).cast("long")
    return whole.join(changed, ["id", "tag"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"), *["kept"] * with_text,
    )


def run_byte_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    return remove_repeated_bytes(read_table(spark, folder, "documents"))
