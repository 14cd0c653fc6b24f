"""Vector codes and whitening against plain numpy versions, on small vectors made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from starmart.llm import vector_codes, whitening

# More columns than the operators read, with names that they use inside.
SCHEMA = "vec_id long, embedding array<float>, label string, x int, width string, code string, error int, component int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, l, 1, "w", "c", 2, 3) for i, v, l in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((5, 20))
    out = [(i, (centres[i % 5] + 0.3 * rng.standard_normal(20)).astype(np.float32).tolist(), None if i % 7 == 0 else f"l{i % 3}") for i in range(300)]
    out += [out[4]] * 40 + [(None, out[9][1], "l1")]  # repeated rows and one without an id
    broken = list(out[0][1])
    odd = [None, [], broken[:5], [*broken[:19], None], [*broken[:19], float("nan")], [*broken[:19], float("inf")]]
    return out, [(1000 + n, v, "l0") for n, v in enumerate(odd)]


def codes_by_hand(rows):
    usable = sorted((r for r in rows), key=lambda r: (r[0] is None, r[0] or 0))
    x = np.floor(4096 * np.array([v for _, v, _ in usable], float)).astype(int)
    places = np.array_split(np.arange(x.shape[1]), 8)
    books = [x[:16, p].copy() for p in places]

    def nearest(p, book):
        distance = ((x[:, p][:, None] - book) ** 2).sum(2)
        return distance.argmin(1), distance.min(1)

    for _ in range(6):
        for p, book in zip(places, books):
            best, _ = nearest(p, book)
            for e in set(best.tolist()):
                book[e] = x[best == e][:, p].sum(0) // (best == e).sum()
    found = [nearest(p, book) for p, book in zip(places, books)]
    error = sum(d for _, d in found)
    labels = [l for *_, l in usable]
    digest = hashlib.sha256(",".join(str(c) for book in books for c in book.ravel().tolist()).encode()).hexdigest()
    return [
        (i, "".join(f"{b[n]:02x}" for b, _ in found), int(error[n]), int(sum(e for e, l in zip(error, labels) if l == labels[n])), digest)
        for n, (i, _, _) in enumerate(usable)
    ]


def test_codes_equal_plain_k_means(spark, rows):
    good, odd = rows
    got = vector_codes.compress_vectors(table(spark, good + odd)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(codes_by_hand(good), key=repr)


def test_trie_shares_beginnings():
    parts = np.array([[1, 2, 3], [1, 2, 4], [0, 2, 3], [1, 2, 3], [1, 0, 0]])
    trie = vector_codes.PartTrie(parts)
    assert [len(value) for _, value in trie.levels] == [2, 3, 4]
    assert trie.weights.tolist() == [1, 1, 2, 1]
    assert (trie.leaves[trie.leaf_of] == parts).all()
    best, distance = trie.nearest(np.array([[9, 9, 9], [1, 2, 3], [1, 2, 3]]))
    assert best.tolist() == [1, 1, 1, 1] and distance.tolist() == [1, 13, 0, 1]


def test_whitening_equals_plain_eigenvectors(spark, rows):
    good, odd = rows
    got = whitening.whiten_vectors(table(spark, good + odd)).toPandas()
    x = np.floor(1024 * np.array([v for _, v, _ in good], float)).astype(int) + 100_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 8 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    want = centred @ vectors[:, :8] / np.sqrt(values[:8])
    for k, rows_ in got.groupby("component"):
        assert np.allclose(rows_["explained"], values[k - 1] / values.sum(), rtol=1e-9)
        mine, theirs = np.sort(rows_["whitened"]), np.sort(want[:, k - 1])
        assert min(np.abs(mine - theirs).max(), np.abs(mine + theirs[::-1]).max()) < 1e-7
    deviations = got[got["component"] == 1].groupby("vec_id", dropna=False)["deviation"].first()
    for (i, _, _), away in zip(good, n * x - total):
        if i is not None:
            assert deviations[i] == (away**2).sum()


@pytest.mark.parametrize("spectrum", [np.r_[np.linspace(9, 5, 9), np.ones(191)], 1 / np.arange(1.0, 201), np.linspace(1, 0.5, 200), np.ones(200), np.r_[3.0, 2, 1, np.zeros(197)]])
def test_filtered_iteration_finds_the_largest_eigenvalues(spectrum):
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((200, 200)))[0]
    matrix = (basis * spectrum) @ basis.T
    values, vectors, images = whitening.leading_eigenvectors(lambda block: matrix @ block, 200, 8)
    assert np.allclose(values, spectrum[:8], atol=1e-11)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11) and np.allclose(images, matrix @ vectors, atol=1e-11)


def test_tables_with_little_to_learn_from(spark):
    assert vector_codes.compress_vectors(table(spark, [])).count() == 0
    assert whitening.whiten_vectors(table(spark, [])).count() == 0
    equal = table(spark, [(i, [0.5, 0.25, 1.0], None) for i in range(5)])  # fewer components than parts, no variance
    codes = vector_codes.compress_vectors(equal).collect()
    assert [(r["code"], r["error"], r["label_error"]) for r in codes] == [("000000", 0, 0)] * 5
    flat = whitening.whiten_vectors(equal).collect()
    assert len(flat) == 15 and {(r["whitened"], r["deviation"], r["explained"], r["identity_error"]) for r in flat} == {(None, 0, 0.0, 0.0)}
