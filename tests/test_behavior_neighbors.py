"""Nearest customers by behavior against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from cartlens.operators.distances import whitening_matrix
from cartlens.plans import jobs


def _brute_force(x: np.ndarray, metric: str) -> np.ndarray:
    """All distances, a customer's own being infinite."""
    if metric == "mahalanobis":
        x = x @ whitening_matrix(np.cov(x.T)).T
    if metric == "cosine":
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        found = 1 - unit @ unit.T
    elif metric == "manhattan":
        found = np.abs(x[:, None] - x[None]).sum(axis=2)
    else:
        found = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    np.fill_diagonal(found, np.inf)
    return found


def _check(rows, ids: list[int], distances: np.ndarray, k: int) -> None:
    place = {user_id: at for at, user_id in enumerate(ids)}
    found: dict[int, list] = {}
    for r in rows:
        found.setdefault(r.user_id, []).append(r)
    assert set(found) == set(ids)
    for user_id, own in found.items():
        own.sort(key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, k + 1)) and len({r.neighbor_id for r in own} | {user_id}) == k + 1
        exact = distances[place[user_id]]
        assert [r.distance for r in own] == pytest.approx(np.sort(exact)[:k].tolist(), abs=1e-6)
        assert [r.distance for r in own] == pytest.approx([exact[place[r.neighbor_id]] for r in own], abs=1e-6)


def test_neighbors_of_the_whole_table(spark, sf001):
    vectors = sorted(map(tuple, jobs.behavior_vectors(spark, sf001).select("user_id", "features").collect()))
    found = jobs.similar_by_behavior(spark, sf001).collect()
    _check(found, [k for k, _ in vectors], _brute_force(np.array([v for _, v in vectors]), "mahalanobis"), 10)
