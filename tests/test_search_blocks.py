import numpy as np
import pyarrow as pa
import pytest

from driftscope.operators import knn

STORED = "vector_id long, embedding array<float>, model_name string, category string"
ASKED = "query_id long, embedding array<float>, top_k int, metric string, model_name string, category string"


@pytest.fixture
def tables(spark):
    """Made-up vectors in pairs of exact copies, and queries of each metric."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(60, 4)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    stored = [(i, points[i % 60].tolist(), f"m{i % 2}", None if i % 5 == 0 else "a") for i in range(120)]
    asked = [(i, rng.normal(size=4).astype(np.float32).tolist(), i % 7, ("cosine", "dot_product", "euclidean")[i % 3],
              f"m{i % 2}" if i % 4 else None, "a" if i % 5 == 1 else None) for i in range(30)]
    return stored, asked


def plain(stored, asked, allowed):
    out = {}
    for q, e, k, metric, *_ in asked:
        e, rows = np.array(e, float), []
        for v in stored:
            x = np.array(v[1], float)
            score = np.sqrt(((x - e) ** 2).sum()) if metric == "euclidean" else (x * e).sum() / (
                np.linalg.norm(e) if metric == "cosine" else 1)
            if allowed(q, v):
                rows.append((score if metric == "euclidean" else -score, v[0]))
        out |= {(q, rank): v for rank, (_, v) in enumerate(sorted((round(s, 12), v) for s, v in rows)[:k], 1)}
    return out


def found(df):
    return {(r["query_id"], r["rank"]): r["vector_id"] for r in df.collect()}


def test_only_the_nearest_donors_are_put_in_order(monkeypatch):
    rng = np.random.default_rng(2)
    dist, ids, ordered, sort = rng.integers(0, 500, 5000) / 4, rng.permutation(5000), [], np.lexsort
    dist[::7], dist[1::7] = np.inf, np.nan
    want = sort((ids, dist))[:5].tolist()
    monkeypatch.setattr(np, "lexsort", lambda keys: ordered.append(len(keys[0])) or sort(keys))
    assert knn.first_by_distance(dist, ids, 5).tolist() == want
    assert sum(ordered) < 100
    few = np.array([3.0, np.inf, 1.0, 1.0])
    assert knn.first_by_distance(few, np.array([1, 2, 9, 4]), 5).tolist() == [3, 2, 0]
    assert knn.first_by_distance(few, np.array([1, 2, 9, 4]), 2).tolist() == [3, 2]
