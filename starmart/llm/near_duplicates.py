"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact verification.

Documents with equal shingle sets are one class from the start. MinHash
signatures are cut into bands, and classes that share a band meet in a bucket.
There, signatures are compared batch by batch: after each batch a pair is
dropped once the posterior probability that it is similar enough falls below a
chosen miss probability. The survivors only decide which documents may belong
together; within these clusters, links are confirmed on whole shingle sets.

No stage writes out all pairs of a group. Documents are reached from one
another step by step, each step comparing one document with those not reached
yet, so a tight group of any size costs few steps and gives one link per
document. Large groups are split into blocks that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import batch_of, key_groups, mixed, text_chunks, word_hashes
from starmart.llm.tables import read_table, stored
from starmart.operators.graph import link_components

WORDS = 5  # words in a shingle
SIMILARITY = 0.8

# 30 bands of 4 hashes miss a pair of similarity 0.8 once in seven million times, one of 0.85 less than once in a billion.
BANDS, ROWS = 30, 4
HASHES = BANDS * ROWS
BATCH = 24  # hashes compared before each pruning
MISS = 1e-6  # accepted probability of pruning a pair that is similar enough

BLOCK_DOCS = 4_000  # signatures that meet in one task
BLOCK_CHARS = 16_000_000  # text that meets in one task

_rng = np.random.default_rng(20)
_SPREAD = _rng.integers(0, 2**32, (3, HASHES), dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    Letters A to Z count as lower case. A text with fewer words than a shingle
    has one shingle of all its words; one without words has none.
    """
    words, starts = word_hashes(pc.ascii_lower(texts))
    grams = np.zeros(max(0, len(words) - width + 1), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            grams = mixed(grams + words[k : k + len(grams)])
        sets = []
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if b - a >= width:
                sets.append(np.unique(grams[a : b - width + 1]))
            elif b > a:
                whole = np.zeros(1, np.uint64)
                for word in words[a:b]:
                    whole = mixed(whole + word)
                sets.append(whole + np.uint64(b - a))
            else:
                sets.append(words[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures of non-empty sets, one row per set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets[:-1]], dtype=np.int64)]).astype(np.int64)
    out = np.empty((len(sets), HASHES), np.uint32)
    for i, (a, b, c) in enumerate(_SPREAD.T):
        x = values * a + b
        x ^= x >> np.uint32(16)
        x *= c
        out[:, i] = np.minimum.reduceat(x, starts)
    return out


def least_matches(compared: int, similarity: float, miss: float = MISS) -> int:
    """Fewest equal hashes, of ``compared``, at which a pair may still be similar enough.

    With a flat prior, the posterior probability of a similarity of at least s
    after m matches of n is the chance of at most m successes in n + 1 trials of
    probability s.
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * similarity**m * (1 - similarity) ** (compared + 1 - m)
        if total >= miss:
            return m
    return compared


def reach(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all of ``count`` items that ``similar`` connects, one link for each item reached.

    ``similar(i, others)`` tells which of the items in ``others`` are similar to item i.
    """
    links, left = [], np.arange(count)
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            found = similar(at, left)
            links += [(at, other) for other in left[found].tolist()]
            queue += left[found].tolist()
            left = left[~found]
    return links


def _sketch(docs: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            sets = shingle_sets(part["text"], width)
            full = [s for s in sets if len(s)]
            signed = iter(signatures(full)) if full else iter(())
            with np.errstate(over="ignore"):
                digests = [(int(s.sum().view(np.int64)), int(mixed(s).sum().view(np.int64))) if len(s) else (0, 0) for s in sets]
            yield batch_of({
                "doc_id": (part["doc_id"], pa.int64()),
                "n_shingles": ([len(s) for s in sets], pa.int64()),
                "set_a": ([a for a, _ in digests], pa.int64()),
                "set_b": ([b for _, b in digests], pa.int64()),
                "signature": ([next(signed).tobytes() if len(s) else None for s in sets], pa.binary()),
                "chars": (pc.binary_length(part["text"]), pa.int64()),
            })

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long, signature binary, chars long")


def _bands(classes: DataFrame) -> DataFrame:
    """``bucket`` and ``rep``: one row for each band of each class."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signed = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, BANDS, ROWS).astype(np.uint64)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signed.shape[:2])
                with np.errstate(over="ignore"):
                    for i in range(ROWS):
                        key = mixed(key + signed[:, :, i])
                yield batch_of({"bucket": (key.ravel().view(np.int64), pa.int64()), "rep": (np.repeat(batch["rep"].to_numpy(), BANDS), pa.int64())})

    return classes.select("rep", "signature").mapInArrow(bands, "bucket long, rep long")


def _in_blocks(rows: DataFrame, group: str, member: str, blocks: str) -> DataFrame:
    """Rows with the pairs of blocks they belong to; a group of one block has the single pair (0, 0)."""
    slot = F.pmod(F.xxhash64(member), F.col(blocks))
    return (
        rows.withColumn("slot", slot).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("long") - 1)))
        .withColumns({"i": F.least("slot", "other"), "j": F.greatest("slot", "other")}).drop("slot", "other", blocks)
        .repartition(group, "i", "j").sortWithinPartitions(group, "i", "j")
    )


def _links(table: pa.Table, pairs: list[tuple[int, int]], member: str) -> pa.RecordBatch | None:
    ids = table[member].to_numpy()
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return batch_of({"a": (ids[a], pa.int64()), "b": (ids[b], pa.int64())})


def _candidate_links(classes: DataFrame, similarity: float) -> DataFrame:
    bands = _bands(classes)
    buckets = bands.groupBy("bucket").agg(F.count("*").alias("n"), F.min("rep").alias("first"), F.bit_xor(F.xxhash64("rep")).alias("who")).where("n > 1")
    # Similar documents share many bands; buckets with the same members are compared once.
    buckets = buckets.groupBy("n", "first", "who").agg(F.min("bucket").alias("bucket")).select("bucket", F.ceil(F.col("n") / BLOCK_DOCS).alias("blocks"))
    members = bands.join(buckets, "bucket").join(classes.select("rep", "signature"), "rep")
    steps = [(n, least_matches(n, similarity)) for n in range(BATCH, HASHES + 1, BATCH)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, ["bucket", "i", "j"]):
            signed = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)

            def similar(at: int, others: np.ndarray) -> np.ndarray:
                alive, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
                for n, least in steps:
                    batch = slice(n - BATCH, n)
                    matches[alive] += (signed[others[alive], batch] == signed[at, batch]).sum(1)
                    alive = alive[matches[alive] >= least]
                found = np.zeros(len(others), bool)
                found[alive] = True
                return found

            if pairs := reach(len(signed), similar):
                yield _links(table, pairs, "rep")

    return _in_blocks(members, "bucket", "rep", "blocks").mapInArrow(compare, "a long, b long")


def _exact_links(docs: DataFrame, clusters: DataFrame, width: int, similarity: float) -> DataFrame:
    """``clusters`` has ``rep``, ``cluster`` and ``blocks``."""
    percent = round(100 * similarity)
    texts = docs.join(clusters, docs["doc_id"] == clusters["rep"]).select("cluster", "rep", "blocks", "text")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, ["cluster", "i", "j"]):
            sets = [s for part in text_chunks(table.to_batches()) for s in shingle_sets(part["text"], width)]
            sizes = np.array([len(s) for s in sets])
            names, flat = np.unique(np.concatenate(sets), return_inverse=True)
            flat = flat.astype(np.int32)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            own = np.zeros(len(names), bool)
            del sets, names

            def similar(at: int, others: np.ndarray) -> np.ndarray:
                mine = flat[ends[at] : ends[at + 1]]
                own[mine] = True
                if 4 * len(others) > len(sizes):
                    before = np.concatenate([[0], np.cumsum(own[flat], dtype=np.int32)])
                    shared = (before[ends[1:]] - before[ends[:-1]])[others]
                else:
                    shared = np.array([own[flat[ends[o] : ends[o + 1]]].sum() for o in others.tolist()])
                own[mine] = False
                return (100 * shared >= percent * (sizes[others] + sizes[at] - shared)) & (shared > 0)

            if pairs := reach(len(sizes), similar):
                yield _links(table, pairs, "rep")
        pa.default_memory_pool().release_unused()  # Spark keeps the Python process for later tasks

    return _in_blocks(texts, "cluster", "rep", "blocks").mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their shingle sets have a Jaccard similarity of
    at least ``similarity`` (whole percents). ``component_id`` is the smallest id
    that links reach and ``kept`` marks that document. Texts without words are
    linked with nothing. Rows that share an id are one document. Rows without an
    id have no component and are kept. Other columns are ignored.
    """
    content = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sketches = stored(_sketch(content, width), "sketches")
    linked = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = linked.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature"), F.first("chars").alias("chars"))
    classes = stored(classes, "shingle-classes")
    clusters = link_components(_candidate_links(classes, similarity)).select(F.col("node").alias("rep"), F.col("component").alias("cluster"))
    sizes = clusters.join(classes, "rep").groupBy("cluster").agg(F.ceil(F.sum("chars") / BLOCK_CHARS).alias("blocks"))
    clusters = stored(clusters.join(sizes, "cluster").select("rep", "cluster", "blocks"), "clusters")
    components = link_components(_exact_links(content, clusters, width, similarity)).select(F.col("node").alias("rep"), F.col("component"))
    named = classes.select("set_a", "set_b", "rep").join(components, "rep", "left").select("set_a", "set_b", F.coalesce("component", "rep").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, similarity=0.85)
