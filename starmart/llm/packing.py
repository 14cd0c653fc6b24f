"""Packing tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized once, and only those longer than a sequence are cut.
The pieces are dealt into shards of bounded size; a grouping genetic algorithm
packs each shard on several islands. Its individuals are whole packings.
Crossover injects well-filled sequences of one parent into the other, removes
the pieces that are then there twice, and fits the displaced ones into the
tightest gaps. In a second epoch the islands' elites meet and breed.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import batch_of, text_chunks
from starmart.llm.tables import read_table, stored, whole_text

SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0  # closes every document
# How the default tokenizer cuts words: endings after an apostrophe, letter runs, single digits, runs of other characters.
RUN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

ISLANDS = 2
GENERATIONS = 6
SHARD_PIECES = 16_000  # pieces that one shard's packing holds in memory

# Bytes of text that go through the tokenizer together, and words remembered per task.
_CHUNK_BYTES = 4_000_000
_REMEMBERED_WORDS = 1_000_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


# --- tokens -------------------------------------------------------------------------------------


def splits_into_runs(tokenizer_json: str) -> bool:
    """Whether the tokenizer ignores case and cuts words into letter runs, digits and runs of other characters before anything else."""
    rules = json.loads(tokenizer_json)
    cuts = (rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    steps = (rules.get("normalizer") or {}).get("normalizers") or [{}]
    return cuts[0].get("pattern") == {"Regex": RUN_PATTERN} and steps[-1] == {"type": "Lowercase"}


def _joined(pool: np.ndarray, places: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``which`` of ``pool`` in a row, and where each starts; stretch i lies between ``places`` i and i + 1."""
    sizes = np.diff(places)[which]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    source = np.repeat((places[which] - ends[:-1]).astype(np.int32), sizes)
    source += np.arange(ends[-1], dtype=np.int32)
    return pool[source], ends


# Kinds of bytes in words that are easy to cut. Letters are a-z and à-ÿ, whose first byte is 0xC3. All else leaves a word
# whole, also apostrophes and angle brackets, which can belong to an ending or a special token.
_LETTER, _DIGIT, _MARK = 1, 2, 3
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = _MARK
_KINDS[[ord("'"), ord("<")]] = 0
_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), 0xC3, *range(0x80, 0xC0)]] = _LETTER


def runs_of(words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The runs of all words in a row, in lower case; where each word's runs start; and which runs the tokenizer does not cut further."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset :][: len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].copy()
    offsets = offsets - offsets[0]
    kind = _KINDS[data]
    second = np.flatnonzero(data[:-1] == 0xC3) + 1  # of the two bytes of à-ÿ
    kind[second[(data[second] == 0x97) | (data[second] == 0xB7)]] = 0  # the signs for times and divided by
    filled = np.flatnonzero(np.diff(offsets))
    easy = np.zeros(len(words), bool)
    if len(filled):
        easy[filled] = np.minimum.reduceat(kind, offsets[filled]) > 0
    plain = np.repeat(easy, np.diff(offsets))
    starts = kind == _DIGIT
    starts[1:] |= kind[1:] != kind[:-1]
    starts &= plain
    starts[offsets[filled]] = True
    second = second[(data[second] < 0x9F) & plain[second]]
    data[second] += 32
    data[(data - ord("A") < 26) & plain] += 32  # unsigned: anything below A is far above 26
    cuts = np.flatnonzero(starts)
    runs = pa.Array.from_buffers(pa.string(), len(cuts), [None, pa.py_buffer(np.append(cuts, len(data)).astype(np.int32)), pa.py_buffer(data)])
    return runs, np.concatenate([[0], np.cumsum(starts)])[offsets], plain[cuts]


class WordEncoder:
    """Token ids of single words, for a tokenizer that splits at white space before anything else.

    Where the tokenizer also splits words into runs, each different run is
    encoded once, many of them together as one text: a token that ends a run
    is known by its name. What was encoded is remembered up to a bound.
    """

    def __init__(self, tokenizer, runs: bool):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.runs = tokenizer, runs
        # Runs are in the tokenizer's normal form already, so its model needs no other step than to read them as bytes.
        self.model = Tokenizer(tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.pool, self.places = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids start (one more entry than words)."""
        parts, firsts, single = runs_of(words) if self.runs else (words, np.arange(len(words) + 1), np.zeros(len(words), bool))
        coded = parts.dictionary_encode()
        which = coded.indices.to_numpy(zero_copy_only=False)
        alone = np.zeros(len(coded.dictionary), bool)
        alone[which] = single
        numbers = self._numbers(coded.dictionary.to_pylist(), alone)
        flat, ends = _joined(self.pool, self.places, numbers[which])
        return flat, ends[firsts]

    def _numbers(self, parts: list[str], single: np.ndarray) -> np.ndarray:
        """The place of each part among those remembered; new ones are encoded."""
        if len(self.numbers) + len(parts) > _REMEMBERED_WORDS:
            self._forget()
        new = [(p, s) for p, s in zip(parts, single.tolist()) if p not in self.numbers]
        for together in (True, False):
            some = [p for p, s in new if s == together]
            for i in range(0, len(some), 20_000):
                self._learn(some[i : i + 20_000], together)
        return np.fromiter((self.numbers[p] for p in parts), np.int64, len(parts))

    def _learn(self, parts: list[str], together: bool) -> None:
        if together:
            coded = self.model.encode_batch_fast([" ".join(parts)], add_special_tokens=False)
        else:
            coded = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        ids = np.array([i for c in coded for i in c.ids], "<u4")
        ends = np.flatnonzero(self.closes[ids]) + 1 if together else np.cumsum([len(c.ids) for c in coded])
        if len(ends) != len(parts):
            raise ValueError("the tokenizer cuts runs in an unexpected way")
        self.numbers.update(zip(parts, range(len(self.numbers), len(self.numbers) + len(parts))))
        self.places = np.concatenate([self.places, len(self.pool) + ends])
        self.pool = np.concatenate([self.pool, ids])


def token_ids(texts: pa.Array, encoder: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of the texts in a row, and where each text's ids start (one more entry than texts).

    A text's ids are those of its words, so each different word is encoded only once.
    """
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    flat, ends = _joined(*encoder.encode(coded.dictionary), coded.indices.to_numpy(zero_copy_only=False))
    offsets = words.offsets.to_numpy()
    return flat, ends[offsets - offsets[0]]


def cut_into_pieces(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text", length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The pieces of every document: key, number, start among its ids, length and checksum of the ids.

    A missing or empty text still gives one piece, which holds the closing id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary file, of fixed size
    runs = splits_into_runs(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encoder = WordEncoder(Tokenizer.from_str(shared.value), runs)
        for part in text_chunks(batches, limit=_CHUNK_BYTES):
            flat, offsets = token_ids(part["text"], encoder)
            rows = []
            for doc, a, b in zip(part["doc_id"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                ids = np.append(flat[a:b], np.uint32(END_ID)).astype("<u4")
                for n, at in enumerate(range(0, len(ids), length)):
                    piece = ids[at : at + length]
                    rows.append((doc, n, at, len(piece), zlib.crc32(piece.tobytes())))
            doc, n, at, size, crc = zip(*rows)
            yield batch_of({
                "doc_id": (doc, pa.int64()), "piece": (n, pa.int32()), "start": (at, pa.int64()), "length": (size, pa.int64()), "ids_crc32": (crc, pa.int64()),
            })
        pa.default_memory_pool().release_unused()  # Spark keeps the Python process for later tasks

    return docs.select(F.col(key).cast("long").alias("doc_id"), whole_text(text).alias("text")).mapInArrow(cut, PIECE_SCHEMA)


# --- packing of one shard -----------------------------------------------------------------------


def best_fit(lengths: np.ndarray, order: np.ndarray, free: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Put each piece, in order, into the bin with the least room that takes it, or into a new one.

    ``free`` is the room of the bins there are. Returns the bin of each piece in
    order, and the number of bins. Bins are kept by their room, and the bits of
    one integer tell which rooms occur, so a piece costs the same however many
    bins are open.
    """
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask, n = 0, len(free)
    for i in np.flatnonzero(free).tolist():
        rooms[free[i]].append(i)
        mask |= 1 << int(free[i])
    out = np.empty(len(order), np.int64)
    for k, size in enumerate(lengths[order].tolist()):
        fits = mask >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            bin_, left = rooms[room].pop(), room - size
            if not rooms[room]:
                mask ^= 1 << room
        else:
            bin_, left = n, capacity - size
            n += 1
        if left:
            rooms[left].append(bin_)
            mask |= 1 << left
        out[k] = bin_
    return out, n


def fitness(lengths: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    """Fewer bins first; among equals, uneven fill, which leaves room in few bins."""
    fill = np.bincount(bins, lengths)
    return -int((fill > 0).sum()), float((fill**2).sum())


def crossover(lengths: np.ndarray, a: np.ndarray, b: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A child of packing ``a`` that inherits whole well-filled bins of ``b``."""
    fill_b = np.bincount(b, lengths)
    good = np.flatnonzero(fill_b >= 0.995 * capacity)
    injected = np.zeros(len(fill_b), bool)
    injected[good[rng.random(len(good)) < 0.3]] = True
    taken = injected[b]
    broken = np.zeros(a.max() + 1, bool)
    broken[a[taken]] = True  # bins of a that hold a piece twice now
    fill_a = np.bincount(a, lengths)
    broken |= (fill_a < 0.98 * capacity) & (rng.random(len(fill_a)) < 0.5)  # and some loose ones, to be packed anew
    stays = ~broken[a] & ~taken
    child = np.empty(len(a), np.int64)
    _, child[stays] = np.unique(a[stays], return_inverse=True)
    n = int(child[stays].max()) + 1 if stays.any() else 0
    _, inherited = np.unique(b[taken], return_inverse=True)
    child[taken] = n + inherited
    placed = stays | taken
    free = capacity - np.bincount(child[placed], lengths[placed]).astype(np.int64)
    displaced = np.flatnonzero(~placed)
    order = displaced[np.argsort(-lengths[displaced], kind="stable")]
    child[order], _ = best_fit(lengths, order, free, capacity)
    return child


def evolve(lengths: np.ndarray, population: list[np.ndarray], capacity: int, seed: int, generations: int = GENERATIONS) -> np.ndarray:
    """The fittest packing after some generations; a population of fewer than three is filled up by noisy best fit."""
    rng = np.random.default_rng(seed)
    while len(population) < 3:
        noise = 1 + (0.02 * rng.standard_normal(len(lengths)) if population else 0)
        order = np.argsort(-lengths * noise, kind="stable")
        bins = np.empty(len(lengths), np.int64)
        bins[order], _ = best_fit(lengths, order, np.empty(0, np.int64), capacity)
        population.append(bins)
    least = -(-int(lengths.sum()) // capacity)
    scored = sorted(((fitness(lengths, p), i, p) for i, p in enumerate(population)), reverse=True)
    for g in range(generations):
        if -scored[0][0][0] <= least:
            break  # no packing has fewer bins
        a, b = rng.permutation(len(scored))[:2]
        child = crossover(lengths, scored[min(a, b)][2], scored[max(a, b)][2], capacity, rng)
        scored = sorted([*scored, (fitness(lengths, child), len(population) + g, child)], reverse=True)[: len(scored)]
    return scored[0][2]


# --- packing of all pieces ----------------------------------------------------------------------


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, which needs a column ``length``.

    Pieces as long as a sequence stand alone. The others are dealt out evenly by
    row number, so equal or repeated keys never meet in one task for being equal.
    """
    rows = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    short = rows.where(F.col("length") < length)
    shards = -(-max(1, short.count()) // SHARD_PIECES)
    dealt = short.select("row", F.col("length").cast("int").alias("size"), F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"))

    def first_epoch(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row", ignore_index=True)
        group["bin"] = evolve(group["size"].to_numpy(np.int64), [], length, seed=int(key[1]) + 1)
        return group

    def last_epoch(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        elites = [g.sort_values("row", ignore_index=True) for _, g in group.groupby("island")]
        own = elites[0][["row", "size", "shard"]]
        bins = evolve(own["size"].to_numpy(np.int64), [e["bin"].to_numpy(np.int64) for e in elites], length, seed=0)
        own = own.assign(sequence_id=int(key[0]) * SHARD_PIECES * 16 + bins).sort_values(["sequence_id", "row"])
        own["offset"] = own.groupby("sequence_id")["size"].cumsum() - own["size"]
        return own[["row", "sequence_id", "offset"]]

    islands = dealt.withColumn("island", F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])))
    elites = islands.groupBy("shard", "island").applyInPandas(first_epoch, "row long, size int, shard long, island int, bin long")
    packed = elites.groupBy("shard").applyInPandas(last_epoch, "row long, sequence_id long, offset long")
    full = F.when(F.col("length") >= length, F.struct((-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
    place = F.coalesce(full, F.struct("sequence_id", "offset"))
    return rows.join(packed, "row", "left").select(*pieces.columns, place["sequence_id"].alias("sequence_id"), place["offset"].alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenize and pack documents with ``doc_id`` and ``text``; one row per piece.

    ``tokenizer`` is a tokenizer file; by default the word-level file in the
    folder that TOKENIZER_DIR names. Rows without a key and repeated rows are
    packed like any other, each for itself. An empty table gives an empty result.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return pack_pieces(cut_into_pieces(docs, f.read(), length=length), length)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in packed sequences."""
    return pack_documents(read_table(spark, folder, "documents"))
