"""Benchmark passages in documents, also when they were slightly edited.

By the pigeonhole principle, an item copied with at most k edits keeps at least
one of any k + 1 pieces unharmed. Each item is therefore cut into its error
budget plus one pieces, one pass over a text finds exact hits of all pieces,
and the surroundings of each hit are verified with Myers' bit-parallel edit
distance. Texts are compared in lower case with white space runs as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table, whole_text

ERROR_RATE = 0.05  # edits per character of an item
MIN_EDITED_CHARS = 40  # shorter items must occur unchanged and as whole words: with edits, they would be found by chance
ITEMS_PER_PASS = 5_000  # the part of the benchmark that is broadcast at once

MATCH_SCHEMA = "doc_id long, item_id long, edits int, start long"


def normalized(text: str) -> str:
    return " ".join(text.lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` adjacent pieces of nearly equal length, with their offsets."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def char_masks(item: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def closest_passage(masks: dict[str, int], length: int, text: str) -> int:
    """Fewest edits between an item of ``length`` characters and any passage of ``text`` (Myers 1999).

    One column of the edit matrix is held in two integers, whose bits say
    whether the distance rises or falls from one row to the next.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    rises, falls, distance = full, 0, length
    best = distance
    for c in text:
        match = masks.get(c, 0)
        diagonal = (((match & rises) + rises) ^ rises) | match | falls
        right_up = falls | ~(diagonal | rises) & full
        right_down = rises & diagonal
        if right_up & top:
            distance += 1
        elif right_down & top:
            distance -= 1
        right_up, right_down = right_up << 1, right_down << 1  # a passage may start anywhere: row 0 stays 0
        falls = right_up & diagonal & full
        rises = (right_down | ~(diagonal | right_up)) & full
        best = min(best, distance)
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word goes on across either border of ``text[start:end]``."""
    joins = lambda at: 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
    return not joins(start) and not joins(end)


class ItemMatcher:
    """Finds passages of a block of benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE):
        import ahocorasick

        budget = lambda text: int(len(text) * error_rate) if len(text) >= MIN_EDITED_CHARS else 0
        self.items = [(item_id, text, budget(text), char_masks(text)) for item_id, text in items]
        owners: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget, _) in enumerate(self.items):
            for offset, piece in pieces(text, budget):
                owners.setdefault(piece, []).append((n, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in owners.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """(item id, edits, start) of the closest passage of each item that the normalized text holds."""
        best: dict[int, tuple[int, int]] = {}
        checked: dict[int, int] = {}  # where the item was last looked for
        for end, (size, places) in self.automaton.iter(text):
            for n, offset in places:
                start = end + 1 - size - offset
                _, item, budget, masks = self.items[n]
                if n in best and not best[n][0] or len(item) < MIN_EDITED_CHARS and not stands_alone(text, start, end + 1):
                    continue
                if n in checked and abs(start - checked[n]) <= budget and budget:
                    # The same passage, unless it begins beyond the stretch that was verified.
                    if best.get(n, (budget + 1, 0))[0] <= budget:
                        continue
                checked[n] = start
                if text.startswith(item, max(0, start)) and start >= 0:
                    edits = 0
                else:
                    edits = closest_passage(masks, len(item), text[max(0, start - budget) : start + len(item) + budget])
                if edits <= budget and edits < best.get(n, (budget + 1, 0))[0]:
                    best[n] = (edits, max(0, start))
        return [(self.items[n][0], edits, start) for n, (edits, start) in sorted(best.items())]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", error_rate: float = ERROR_RATE) -> DataFrame:
    """Pairs of document and benchmark item, with the fewest edits and where the passage starts in the normalized text.

    ``benchmark`` has ``item_id`` and ``text``. It is broadcast in blocks of
    bounded size, each of which meets all documents. Items of fewer than
    MIN_EDITED_CHARS characters are found where they stand unchanged between word
    borders. Missing and empty texts match nothing, repeated rows are reported
    each, and an empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    content = docs.select(F.col(key).cast("long").alias("doc_id"), whole_text(text).alias("text"))
    rows = ((r["item_id"], normalized(r["text"])) for r in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator())
    items = ((i, t) for i, t in rows if t)
    found = spark.createDataFrame([], MATCH_SCHEMA)
    while block := list(islice(items, ITEMS_PER_PASS)):
        found = found.unionAll(_scan(content, spark.sparkContext.broadcast(block), error_rate))
    return found


def _scan(content: DataFrame, block, error_rate: float) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ItemMatcher(block.value, error_rate)
        for batch in batches:
            rows = [
                (doc, item, edits, start)
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                for item, edits, start in matcher.find(normalized(text.as_py()))
            ]
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "edits", "start"])

    return content.mapInArrow(scan, MATCH_SCHEMA)


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
