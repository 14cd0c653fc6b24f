"""Embedding vectors as integers, and sums over them that Spark partitions compute with numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from starmart.llm.arrays import batch_of
from starmart.llm.tables import stored

LARGEST = 1 << 26  # scaled components beyond it are taken as it, so that sums of squares fit a long


def matrix(vectors: pa.Array) -> np.ndarray:
    """Stored vectors of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(vectors.to_pylist()), "<i4").astype(np.int64).reshape(len(vectors), -1)


def integer_vectors(rows: DataFrame, vector: str, scale: float, shift: int = 0, keep: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """The stored columns ``keep`` with ``x``, each component as ``floor(scale * component) + shift``; and the vectors' length.

    ``x`` holds 32-bit numbers as bytes, which reach Python many times faster than an array column.

    Rows without a vector, or with a missing or non-finite component, are left
    out. So are vectors of another length than most have (of two lengths that
    are equally common, the greater counts). The length is 0 if no row is left.
    """
    source = rows.select(*keep, F.col(vector).cast("array<double>").alias("x"))
    schema = StructType([*source.schema.fields[:-1], StructField("x", BinaryType()), StructField("width", IntegerType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch["x"]))
            values = batch["x"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            sizes = pc.list_value_length(batch["x"]).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            faulty = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            good = (faulty[ends] == faulty[ends - sizes]) & (sizes > 0)
            whole = np.clip(np.floor(values[np.repeat(good, sizes)] * scale), -LARGEST, LARGEST).astype("<i4") + np.int32(shift)
            places = np.concatenate([[0], np.cumsum(sizes[good]) * 4]).astype(np.int32)
            x = pa.Array.from_buffers(pa.binary(), int(good.sum()), [None, pa.py_buffer(places), pa.py_buffer(whole)])
            yield pa.RecordBatch.from_arrays([*batch.filter(pa.array(good)).columns[:-1], x, pa.array(sizes[good], pa.int32())], schema.names)

    table = stored(source.mapInArrow(convert, schema), "vectors")
    common = table.groupBy("width").count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    return table.where(F.col("width") == width).drop("width"), width


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, exact: bool = False) -> np.ndarray:
    """The sum over all vectors of ``part(matrix of vectors)``, which gives ``size`` numbers (whole ones if ``exact``).

    Each task adds up its own vectors and Spark adds up the tasks, so only ``size`` numbers reach the driver.
    """
    number, arrow, kind = (np.int64, pa.int64(), "long") if exact else (np.float64, pa.float64(), "double")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, number)
        for batch in batches:
            if batch.num_rows:
                total += part(matrix(batch["x"]))
        places = np.flatnonzero(total)
        yield batch_of({"place": (places, pa.int32()), "total": (total[places], arrow)})

    out = np.zeros(size, number)
    totals = rows.select("x").mapInArrow(task, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    for place, total in totals.collect():
        out[place] = total
    return out
