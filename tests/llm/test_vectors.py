"""Whitening and hard negatives against plain numpy on small made-up vectors with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfold.llm import hard_negatives, whitening

VECTORS = "id long, v array<double>, whitened string"
ODD = [(90, None, "x"), (91, [1.0, None, 2.0, 0.0], "x"), (92, [float("nan")] * 4, "x"), (93, [float("inf"), 0.0, 0.0, 0.0], "x"), (94, [], "x"), (95, [1.0], "x")]


def test_rotated_factor_has_the_eigenvectors():
    rng = np.random.default_rng(1)
    for size, rank in [(1, 1), (5, 5), (9, 4), (16, 16)]:
        half = rng.normal(size=(size, rank)) * 10.0 ** rng.integers(-3, 3, rank)
        matrix = half @ half.T
        factor = whitening.cholesky(matrix)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix)
        rotated = whitening.orthogonal_columns(factor)
        assert np.allclose(rotated @ rotated.T, matrix, atol=1e-9 * matrix.max())
        wanted = np.linalg.eigvalsh(matrix)[::-1][:rank]
        assert np.allclose((rotated**2).sum(0), wanted, rtol=1e-6, atol=1e-12 * wanted.max())


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(80, 4)) @ rng.normal(size=(4, 4)) + 1e6
    points[:, 3] = points[:, 0]  # a repeated dimension adds no component
    rows = [(k, p.tolist(), "old") for k, p in enumerate(points)]
    table = spark.createDataFrame(rows + rows[:1] + ODD, VECTORS).repartition(3)
    model = whitening.fit_whitening(whitening.usable(table, "v"), "v")
    assert model.n == 81 and len(model.variances) == 3 and abs(model.explained.sum() - 1) < 1e-9
    found = {r.id: r.whitened for r in whitening.whiten(table, "v", model).collect()}
    assert all(found[odd[0]] is None for odd in ODD)
    white = np.array([found[k] for k in [*range(80), 0]])
    assert np.abs(white.T @ white / 81 - np.eye(3)).max() < 1e-6


def test_components_per_row_have_exact_deviations(spark):
    rows = [(k, [k * k % 7 + 10**6, k % 3 + 10**6], None) for k in range(20)] + [(None, [10**6, 10**6], None)]
    found = whitening.whitened_components(spark.createDataFrame(rows, "id long, v array<bigint>, n string"), "id", "v", 5).collect()
    points = np.array([r[1] for r in rows])
    apart = dict(zip([r[0] for r in rows], ((21 * points - points.sum(0)) ** 2).sum(1).tolist(), strict=True))
    assert len(found) == 42 and {r.component for r in found} == {1, 2}
    assert all(r.deviation == apart[r.id] and r.n == 21 and r.identity_error < 1e-9 for r in found)


@pytest.mark.parametrize("rows", [[], ODD[:5], [(1, [2.0, 3.0], "a")] * 3])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whitening.whitened_components(spark.createDataFrame(rows, VECTORS), "id", "v").count() == 0


def test_scores_in_residues_are_exact():
    rng = np.random.default_rng(3)
    for size, reach in [(1, 2), (64, 200), (200, 10**4), (70, 3 * 10**7)]:
        left, right = (rng.integers(-reach, reach, (n, size)) for n in (5, 7))
        left[0] = right[0] = reach  # the greatest score there can be
        right[1] = -reach
        primes = hard_negatives.enough_primes(left, right)
        scores = hard_negatives.Residues(left, primes).scores(hard_negatives.Residues(right, primes), slice(0, 5))
        assert (scores == left @ right.T).all()
    with pytest.raises(ValueError, match="too long"):
        hard_negatives.enough_primes(np.full((1, 9), 10**9), np.full((1, 9), 10**9))


def plain_negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    """Every anchor and positive by full sorting."""
    rows = [(k, label, np.floor(np.array(v) * 256).astype(int)) for k, label, v in rows]
    out = []
    for anchor, label, vector in rows:
        if anchor in anchors:
            near = sorted((-int(v @ vector), k, other) for k, other, v in rows if k != anchor)
            for score, positive, _ in [n for n in near if n[2] == label][:5]:
                fit = [n for n in near if n[2] != label and 30 * -score <= 100 * -n[0] <= 90 * -score][:10]
                out += [(anchor, positive, rank + 1, n[1], -score, -n[0]) for rank, n in enumerate(fit)]
    return set(out)


@pytest.mark.parametrize("held", [hard_negatives.HELD_COMPONENTS, 0])
def test_hard_negatives_match_full_sorting(spark, monkeypatch, held):
    monkeypatch.setattr(hard_negatives, "HELD_COMPONENTS", held)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    rng = random.Random(4)
    rows = [(k, rng.choice("abc"), [rng.gauss(0.2, 0.3) for _ in range(70)] if k % 4 else [0.5, -0.25] * 35) for k in range(300)]
    rows.append((1000, "alone", [0.1] * 70))
    odd = [(None, "a", [1.0] * 70), (2000, None, [1.0] * 70), (2010, "a", None), (2020, "b", [None] * 70), (2030, "c", [float("inf")] * 70)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "id long, label string, vector array<double>, rank int").repartition(4)
    found = hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0)
    wanted = plain_negatives(rows, set(range(0, 2001, 10)))
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(set(result)) and set(result) == wanted and len({r[0] for r in result}) == 30


def test_hard_negatives_of_odd_tables(spark):
    schema = "id long, label string, vector array<double>"
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    rows = [(1, "a", [1.0, 0.0]), (1, "a", [1.0, 0.0]), (2, "a", [1.0]), (3, "b", [0.5, 4.0]), (3, "b", [0.5, 4.0]), (4, "b", [])]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, schema), F.col("id") == 1)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(1, 2, 1, 3, 65536, 32768), (1, 2, 2, 3, 65536, 32768)]
