"""Passages that occur more than once in a collection of texts, found exactly.

A passage is a window of a fixed number of symbols (bytes or words). Windows are
grouped by winnowed anchors (see ``windows``), and texts meet on the seeds at
these anchors, never pairwise. A group of windows that occurs again as a whole
is settled at once. Where only part of a group is repeated, one copy of its text
goes to the next level, which extends the seeds in both directions. At the last
level a seed is a whole window, and nothing stays open.

Seeds that occur once are dropped before anything is joined, so the work after
the first pass follows the amount of repeated text. Copies are counted, not
paired: a passage shared by a million texts costs one row per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import batch_of, text_chunks
from starmart.llm.tables import stored, whole_text
from starmart.llm.windows import window_groups

KEY = ["id", "tag", "piece"]
_MARK = "struct<at:long,n:long,copies:int>"
LAST_ID = 2**63 - 1


@dataclass(frozen=True)
class Symbols:
    """How texts become symbols: ``read`` turns an Arrow array of texts into 64-bit symbols and the texts' offsets."""

    read: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    width: int  # symbols in a window
    seeds: tuple[int, ...]  # symbols in a seed at each level; the last is a whole window
    first_stays: bool  # whether a passage is kept where it occurs first


def text_key(key: str = "doc_id", text: str = "text") -> list[Column]:
    """``id`` and ``tag`` of a text. Rows without an id come last; the tag tells texts apart that share an id."""
    return [F.coalesce(F.col(key).cast("long"), F.lit(LAST_ID)).alias("id"), F.hash(whole_text(text)).alias("tag")]


def _groups(texts: DataFrame, read: Callable, width: int, seed: int) -> DataFrame:
    schema = "seed long, cover long, id long, tag int, piece long, at long, n long, copies int"

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, "content"):
            symbols, offsets = read(part["content"])
            _, g = window_groups(symbols, offsets, width, seed)
            column = {c: part[c].to_numpy()[g.text] for c in [*KEY, "copies"]}
            yield batch_of({
                "seed": (g.seed.view(np.int64), pa.int64()), "cover": (g.cover.view(np.int64), pa.int64()),
                "id": (column["id"], pa.int64()), "tag": (column["tag"], pa.int32()), "piece": (column["piece"], pa.int64()),
                "at": (column["piece"] + g.first - offsets[g.text], pa.int64()), "n": (g.last - g.first + 1, pa.int64()),
                "copies": (column["copies"], pa.int32()),
            })

    return texts.select(*KEY, "copies", "content").mapInArrow(group, schema)


def _marks(groups: DataFrame, first_stays: bool) -> DataFrame:
    """Settled groups of repeated windows (``copies`` 0), and one text of each group that is still open.

    An open group's ``copies`` says whether its windows are known to occur again (2) or not (1).
    """
    shared = groups.groupBy("seed").agg(F.count("*").alias("times"), F.max("copies").alias("most")).where("times > 1 OR most > 1").select("seed")
    members = stored(groups.join(shared, "seed"), "shared-seeds")
    covers = members.groupBy("seed", "cover").agg(F.sum("copies").alias("times"), F.min(F.struct("id", "at", "tag", "piece", "n")).alias("first"))
    kinds = covers.groupBy("seed").agg(F.count("*").alias("kinds")).where("kinds > 1")
    repeated = covers.where("times > 1").select("seed", "cover", "first")
    settled = members.join(repeated, ["seed", "cover"])
    if first_stays:
        settled = settled.where("id != first.id OR at != first.at")
    still_open = covers.join(kinds, "seed").select("first.*", F.when((F.col("times") > 1) & F.lit(not first_stays), 2).otherwise(1).alias("copies"))
    return settled.select(*KEY, "at", "n", F.lit(0).alias("copies")).unionAll(still_open.select(*KEY, "at", "n", "copies"))


def _open_texts(marked: DataFrame, read: Callable, width: int, packed: bool) -> DataFrame:
    """The symbols under each open mark, as texts of their own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, "content", 1_000_000):
            symbols, offsets = read(unpacked(part["content"]) if packed else part["content"])
            rows = []
            for i, (id_, tag, piece, marks) in enumerate(zip(*(part[c].to_pylist() for c in [*KEY, "marks"]))):
                for m in marks:
                    if m["copies"]:
                        a = int(offsets[i]) + m["at"] - piece
                        rows.append((id_, tag, m["at"], m["copies"], symbols[a : a + m["n"] + width - 1].tobytes()))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
            yield batch_of(dict(zip([*KEY, "copies", "content"], zip(columns, kinds))))

    return marked.select(*KEY, "marks", "content").mapInArrow(cut, "id long, tag int, piece long, copies int, content binary")


def read_symbols(content: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Symbols that were written as 64-bit values."""
    values = content.to_pylist()
    return np.frombuffer(b"".join(values), np.uint64), np.concatenate([[0], np.cumsum([len(v) // 8 for v in values], dtype=np.int64)]).astype(np.int64)


def _packed(texts: DataFrame) -> DataFrame:
    """Texts compressed one by one, for the shuffle: they take about 60 % of the space that Spark's own compression leaves."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1)
        for part in text_chunks(batches, "content"):
            content = [squeeze.compress(t.as_buffer()) for t in part["content"].cast(pa.binary())]
            yield batch_of({"id": (part["id"], pa.int64()), "tag": (part["tag"], pa.int32()), "content": (content, pa.binary())})

    return texts.select("id", "tag", "content").mapInArrow(pack, "id long, tag int, content binary")


def unpacked(content: pa.Array) -> pa.Array:
    expand = zstandard.ZstdDecompressor()
    return pa.array([expand.decompress(c.as_buffer()) if len(c.as_buffer()) else b"" for c in content], pa.binary()).cast(pa.string())


def _with_marks(texts: DataFrame, marks: DataFrame, keys: list[str]) -> DataFrame:
    return texts.join(marks.groupBy(*keys).agg(F.collect_list(F.struct("at", "n", "copies").cast(_MARK)).alias("marks")), keys)


def repeated_windows(docs: DataFrame, symbols: Symbols, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts with repeated windows: ``id``, ``tag``, packed ``content`` and ``ranges`` (``at``, ``n``) of window starts."""
    texts = docs.select(*text_key(key, text), F.lit(0).cast("long").alias("piece"), F.lit(1).alias("copies"), whole_text(text).alias("content"))
    marks = _marks(_groups(texts, symbols.read, symbols.width, symbols.seeds[0]), symbols.first_stays)
    marked = stored(_with_marks(_packed(texts), marks, ["id", "tag"]).withColumn("piece", F.lit(0).cast("long")), "marked-texts")
    found, level = None, marked
    for i, seed in enumerate(symbols.seeds[1:]):
        pieces = stored(_open_texts(level, read_symbols if i else symbols.read, symbols.width, packed=i == 0), "open-texts")
        marks = stored(_marks(_groups(pieces, read_symbols, symbols.width, seed), symbols.first_stays), "marks")
        settled = marks.where("copies = 0").select("id", "tag", "at", "n")
        found = settled if found is None else found.unionAll(settled)
        level = _with_marks(pieces.drop("copies"), marks.where("copies > 0"), KEY)
    later = found.groupBy("id", "tag").agg(F.collect_list(F.struct("at", "n")).alias("later"))
    ranges = F.concat(F.transform(F.filter("marks", lambda m: m["copies"] == 0), lambda m: F.struct(m["at"].alias("at"), m["n"].alias("n"))), F.coalesce("later", F.array().cast("array<struct<at:long,n:long>>")))
    return marked.join(later, ["id", "tag"], "left").select("id", "tag", "content", ranges.alias("ranges")).where(F.size("ranges") > 0)


def covered(length: int, ranges: list[dict], width: int) -> np.ndarray:
    """Which of a text's symbols lie in a repeated window."""
    change = np.zeros(length + 1, np.int64)
    at = np.array([r["at"] for r in ranges], np.int64)
    end = at + np.array([r["n"] for r in ranges], np.int64) - 1 + width
    np.add.at(change, at, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0
