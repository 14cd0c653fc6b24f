"""Helpers for work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 500_000  # text handled at once; arrays made from it take up to a hundred times as much


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes of text each, and at least one row."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def key_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys from batches that are sorted by them, also across batch borders."""
    pending: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in keys])
        starts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1
        cuts = [0, *starts.tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(values[:, a])
            if pending and key != last:
                yield pa.Table.from_batches(pending)
                pending = []
            pending.append(batch.slice(a, b - a))
            last = key
    if pending:
        yield pa.Table.from_batches(pending)


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of each 64-bit value spread over all bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in a row, and where each text's words start (one more entry than texts).

    Words are runs of anything but space, tab, line feed, vertical tab, form
    feed and carriage return. Each different word is hashed once.
    """
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    which = coded.indices.to_numpy(zero_copy_only=False)
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.empty(0, np.uint64)
    full = distinct != ""  # white space at an end leaves an empty string
    real = full[which] if len(which) else np.empty(0, bool)
    before = np.concatenate([[0], np.cumsum(real)])
    offsets = split.offsets.to_numpy()
    return hashes[which[real]] if len(which) else hashes, before[offsets - offsets[0]]


def batch_of(columns: dict[str, tuple[object, pa.DataType]]) -> pa.RecordBatch:
    """A record batch from named values and their Arrow types."""
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], list(columns))
