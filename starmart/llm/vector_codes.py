"""Vectors compressed to short codes: each part of a vector is named by the nearest entry of the part's codebook.

The distances from all parts to all entries are found along a trie. Its levels
are the dimensions of a part, its nodes the different beginnings that parts
have, so the distance vector of a shared beginning is computed once. Codebooks
are refined by k-means, in whole numbers throughout: a result does not depend
on how Spark divides the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table, stored
from starmart.llm.vectors import integer_vectors, matrix, summed

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6


class PartTrie:
    """The different rows of a matrix, as a trie with one level per column.

    Rows in lexicographic order show where each node begins: where the row
    differs from the one before in this column or an earlier one.
    """

    def __init__(self, parts: np.ndarray):
        order = np.lexsort(parts.T[::-1])
        ordered = parts[order]
        begins = np.ones(parts.shape, bool)
        np.logical_or.accumulate(ordered[1:] != ordered[:-1], axis=1, out=begins[1:])
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # the parent and the value of each node
        node = np.zeros(len(parts), np.int64)
        for column, first in enumerate(begins.T):
            self.levels.append((node[first], ordered[first, column]))
            node = np.cumsum(first) - 1
        self.leaves = ordered[begins[:, -1]]
        self.weights = np.bincount(node, minlength=len(self.leaves))
        self.leaf_of = np.empty(len(parts), np.int64)
        self.leaf_of[order] = node

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each leaf, the first of equally near ones, and its squared distance."""
        distances = np.zeros((1, len(entries)), np.int64)
        for (parent, value), column in zip(self.levels, entries.T):
            step = value[:, None] - column
            distances = distances[parent] + step * step
        best = distances.argmin(1)
        return best, distances[np.arange(len(best)), best]


def part_columns(width: int, parts: int = PARTS) -> list[slice]:
    """Where each part lies in a vector; the first parts are one longer where the length cannot be shared out equally."""
    ends = np.cumsum([len(p) for p in np.array_split(np.arange(width), parts)]).tolist()
    return [slice(a, b) for a, b in zip([0, *ends], ends) if b > a]


def refined(vectors: DataFrame, columns: list[slice], codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them; unused entries stay."""

    def totals(x: np.ndarray) -> np.ndarray:
        out = []
        for place, entries in zip(columns, codebooks):
            trie = PartTrie(x[:, place])
            best, _ = trie.nearest(entries)
            # Sums of doubles are exact here: a batch of components stays far below 2 ** 53.
            weigh = lambda w: np.bincount(best, w, len(entries)).astype(np.int64)
            out += [weigh(trie.weights), *(weigh(trie.weights * column) for column in trie.leaves.T)]
        return np.concatenate(out)

    sums = summed(vectors, totals, sum(len(e) * (e.shape[1] + 1) for e in codebooks), exact=True)
    out = []
    for entries in codebooks:
        counts, *means = sums[: len(entries) * (entries.shape[1] + 1)].reshape(-1, len(entries))
        sums = sums[len(entries) * (entries.shape[1] + 1) :]
        out.append(np.where(counts[:, None] > 0, np.stack(means, 1) // np.maximum(counts, 1)[:, None], entries))
    return out


def compress_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> DataFrame:
    """One row per usable vector: ``vec_id``, ``code`` (two hex digits per part), ``error``, ``label_error`` and ``codebooks_sha256``.

    The codebooks start from the vectors with the smallest keys. ``error`` is
    the squared distance between a vector and what its code stands for,
    ``label_error`` its sum over all vectors with the same label, missing labels
    together. Rows with a missing or non-finite component, or with a vector of an
    unusual length, are left out. Rows without a key are coded but start no
    codebook, repeated rows are coded each, and an empty table gives an empty result.
    """
    source = rows.select(F.col(key).cast("long").alias("vec_id"), F.col(label).alias("label"), vector)
    vectors, width = integer_vectors(source, vector, SCALE, keep=("vec_id", "label"))
    first = vectors.where("vec_id IS NOT NULL").orderBy("vec_id", "x").limit(entries).select("x").collect()
    columns = part_columns(width, parts) if first else []
    codebooks = [matrix(pa.array([r["x"] for r in first], pa.binary()))[:, place] for place in columns]
    for _ in range(rounds if first else 0):
        codebooks = refined(vectors, columns, codebooks)
    digest = hashlib.sha256(",".join(str(c) for entries_ in codebooks for c in entries_.ravel().tolist()).encode()).hexdigest()
    digits = np.array([f"{i:02x}" for i in range(entries)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, error = np.full(batch.num_rows, "", object), np.zeros(batch.num_rows, np.int64)
            for place, book in zip(columns, codebooks):
                trie = PartTrie(matrix(batch["x"])[:, place])
                best, distance = trie.nearest(book)
                code += digits[best[trie.leaf_of]].astype(object)
                error += distance[trie.leaf_of]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(code, pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])

    kind = vectors.schema["label"].dataType.simpleString()
    coded = stored(vectors.where(F.lit(bool(first))).mapInArrow(encode, f"vec_id long, label {kind}, code string, error long"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("shared")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("shared"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all embeddings."""
    return compress_vectors(read_table(spark, folder, "embeddings"))
