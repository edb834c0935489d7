"""Whitening against the eigenvectors of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from cabindex.llm.whitening import SCALE, Bidiagonal, whitened

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def frame(spark, vectors, first: int = 0):
    rows = [(first + i, None if v is None else [None if x is None else float(x) for x in v], 1, "w") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def checked(spark, vectors: np.ndarray, components: int) -> int:
    vectors = vectors.astype(np.float32)
    x = np.floor(SCALE * vectors.astype(float)).astype(np.int64)
    n, sums, centred = len(x), x.sum(axis=0), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    found = whitened(frame(spark, vectors), components).toPandas()
    kept = min(components, int((values > 1e-9 * values[0]).sum()))
    assert len(found) == n * kept and found["identity_error"].max() < 1e-9
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True)) for row in x]
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    one = found[found["component"] == 1].sort_values("vec_id")
    assert one["deviation"].tolist() == exact and set(found["n"]) == {n}
    shares = found.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(shares, values[:kept] / values.sum(), rtol=1e-9)
    for i in range(kept):
        if all(abs(values[i] - values[j]) > 1e-6 * values[0] for j in (i - 1, i + 1) if 0 <= j < len(values)):
            want = centred @ directions[:, i] / values[i] ** 0.5
            assert np.allclose(table[:, i] * np.sign(table[:, i] @ want), want, atol=1e-8)
    assert np.allclose(table.T @ table / n, np.eye(kept), atol=1e-9)
    return kept


@pytest.mark.parametrize("offset", [0, 1000])
def test_equals_eigenvectors(spark, offset):
    random = np.random.default_rng(1)
    assert checked(spark, random.standard_normal((300, 12)) * np.linspace(1, 5, 12) + offset, 5) == 5


def test_fewer_directions_than_dimensions(spark):
    random = np.random.default_rng(2)
    whole = random.integers(-5, 6, (60, 3)) @ random.integers(-2, 3, (3, 9))
    assert checked(spark, whole, 8) == 3


def test_equal_deviations(spark):
    corners = np.vstack([s * np.eye(6) for s in (1, -1)] * 2)
    assert checked(spark, corners, 4) == 4


def test_stops_once_the_largest_are_settled():
    random = np.random.default_rng(3)
    turn = np.linalg.qr(random.standard_normal((200, 200)))[0]
    deviations = 0.5 ** np.minimum(np.arange(200), 12)
    deviations[:3] = 1
    rows = (turn * deviations) @ turn.T
    small = Bidiagonal(lambda v: (rows.T @ (rows @ v), float(np.square(rows @ v).sum())), 200, np.linalg.norm(rows))
    while not small.settled(6):
        small.step()
    assert len(small.right) < 150
    values = np.linalg.svd(small.matrix, compute_uv=False)
    assert np.allclose(values[:6], deviations[:6], rtol=1e-12)


def test_odd_rows(spark):
    good = np.random.default_rng(4).standard_normal((20, 2)).tolist()
    odd = [None, [], [None, 1], [float("nan"), 1], [float("inf"), 1], [1e30, 1], [1, 2, 3]]
    found = whitened(frame(spark, good + odd), 32).toPandas()
    assert set(found["vec_id"]) == set(range(20)) and len(found) == 40
    assert whitened(frame(spark, [[1, 2]] * 5), 2).count() == 0
    assert whitened(frame(spark, []), 2).count() == 0
