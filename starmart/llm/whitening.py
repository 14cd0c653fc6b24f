"""Embeddings projected on their strongest directions and scaled to unit variance.

The directions are found by Chebyshev-filtered subspace iteration. A block of
trial vectors is multiplied by a polynomial of the covariance matrix, which is
small on the part of the spectrum that is not wanted and grows fast above it.
Each power costs one pass over the embeddings; the matrix itself is never
built. The block is then made orthonormal and rotated to the best eigenvectors it
holds (Rayleigh-Ritz), until what it misses is down to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import batch_of
from starmart.llm.tables import read_table
from starmart.llm.vectors import integer_vectors, matrix, summed

SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8
TOLERANCE = 1e-12  # how far the covariance may turn a component away from itself, as a share of the largest eigenvalue
FILTER_GROWTH = 1e7  # of the strongest wanted direction over the weakest, in one filter; more would drown the weak one in rounding
MOST_PRODUCTS = 20


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], width: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, their unit eigenvectors as columns, and the product of the matrix with these.

    ``product`` multiplies a symmetric matrix without negative eigenvalues by a
    block of vectors. The block holds more vectors than asked for. It is doubled
    when the wanted eigenvalues stand out so little from those it leaves out
    that filtering would take more than MOST_PRODUCTS products.
    """
    rng = np.random.default_rng(0)
    block = np.linalg.qr(rng.standard_normal((width, min(width, 3 * count))))[0]
    while True:
        image = product(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        missed, goal = np.linalg.norm(image - block * values, axis=0)[:count].max(), TOLERANCE * values[0]
        if block.shape[1] == width or missed <= goal:
            return values[:count], block[:, :count], image[:, :count]
        # The unwanted spectrum, from 0 to the block's smallest value, is mapped to [-1, 1], where the polynomial stays small.
        half = max(values[-1], 1e-9 * values[0]) / 2
        weakest, strongest = np.arccosh(np.maximum(values[[count - 1, 0]] / half - 1, 1 + 1e-9))  # growth with each power
        if np.log(missed / goal) > MOST_PRODUCTS * weakest:
            more = min(width, 2 * block.shape[1]) - block.shape[1]
            block = np.hstack([image / np.linalg.norm(image, axis=0), rng.standard_normal((width, more))])
        else:
            last, block = block, image / half - block
            for _ in range(int(np.clip(np.log(FILTER_GROWTH) / max(strongest - weakest, 1e-9), 2, MOST_PRODUCTS)) - 1):
                last, block = block, 2 * (product(block) / half - block) - last
        block = np.linalg.qr(block)[0]


def whiten_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, numbered from the strongest.

    ``whitened`` is the vector's place along the component in standard
    deviations, ``explained`` the component's share of all variance,
    ``deviation`` the squared distance from the mean times the squared number of
    vectors ``n`` (missing where it exceeds a long), and ``identity_error`` how far
    the covariance of ``whitened`` is from the identity. Rows with a missing or
    non-finite component, or with a vector of an unusual length, are left out;
    rows without a key and repeated rows count like any other. Along a component
    without variance ``whitened`` is missing. An empty table gives an empty result.
    """
    vectors, width = integer_vectors(rows.select(F.col(key).cast("long").alias("vec_id"), vector), vector, SCALE, SHIFT, ("vec_id",))
    n, *sums = summed(vectors, lambda x: np.concatenate([[len(x)], x.sum(0)]), width + 1, exact=True).tolist()
    mean, total = np.array([s / max(n, 1) for s in sums]), np.array(sums, np.int64)
    variance = 0.0

    def product(block: np.ndarray) -> np.ndarray:
        nonlocal variance

        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return np.append(centred.T @ (centred @ block), np.vdot(centred, centred))

        *cells, spread = summed(vectors, part, block.size + 1) / max(n, 1)
        variance = spread
        return np.reshape(cells, block.shape)

    values, directions, images = np.zeros(0), np.zeros((width, 0)), np.zeros((width, 0))
    if n:
        values, directions, images = leading_eigenvectors(product, width, min(components, width))
    real = values > 1e-12 * variance
    scale = np.where(real, 1 / np.sqrt(np.where(real, values, 1)), np.nan)
    off = np.abs((directions.T @ images) * np.outer(scale, scale) - np.eye(len(values)))[np.ix_(real, real)].max(initial=0.0)
    share = values / variance if variance else np.zeros(len(values))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch["x"])
            away = n * x - total
            size = (away.astype(np.float64) ** 2).sum(1)
            white = ((x - mean) @ (directions * scale)).ravel()
            deviation = pa.array(np.repeat((away * away).sum(1), k), mask=np.repeat(size > 9.2e18, k))
            yield batch_of({
                "vec_id": (batch["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), k))), pa.int64()),
                "component": (np.tile(np.arange(1, k + 1), len(x)), pa.int32()), "deviation": (deviation, pa.int64()),
                "whitened": (pa.array(white, mask=np.isnan(white)), pa.float64()), "explained": (np.tile(share, len(x)), pa.float64()),
            })

    return vectors.mapInArrow(project, "vec_id long, component int, deviation long, whitened double, explained double").select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(float(off)).alias("identity_error")
    )


def run_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened embeddings."""
    return whiten_vectors(read_table(spark, folder, "embeddings"))
