"""Isolation forest for one numeric column at a time (Liu, Ting and Zhou 2008).

Trees are grown per (group, column) with ``applyInPandas`` on a seeded
sample pool of at most trees x sample_size values; the fitted forest
(trees x nodes, bounded by the settings) is broadcast and every value is
scored in ``mapInPandas``.  Score s(x) = 2^(-E[h(x)] / c(psi)); larger means
more isolated.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftscope.operators.prep import iforest_average_path
from driftscope.operators.ranks import positions


def _grow(values: np.ndarray, rng: np.random.Generator, max_depth: int):
    """One 1-D isolation tree as arrays (split, left, right, size)."""
    split, left, right, size = [], [], [], []

    def build(v: np.ndarray, depth: int) -> int:
        node = len(split)
        split.append(np.nan), left.append(-1), right.append(-1), size.append(len(v))
        lo, hi = (v.min(), v.max()) if len(v) else (0.0, 0.0)
        if depth >= max_depth or len(v) <= 1 or lo == hi:
            return node
        s = rng.uniform(lo, hi)
        split[node] = s
        l_idx = build(v[v < s], depth + 1)
        r_idx = build(v[v >= s], depth + 1)
        left[node], right[node] = l_idx, r_idx
        return node

    build(values, 0)
    return np.array(split), np.array(left), np.array(right), np.array(size)


def _path_lengths(x: np.ndarray, tree) -> np.ndarray:
    split, left, right, size = tree
    node = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x))
    active = left[node] >= 0
    while active.any():
        go_left = x < split[node]
        nxt = np.where(go_left, left[node], right[node])
        node = np.where(active, nxt, node)
        depth = depth + active
        active = left[node] >= 0
    leaf = np.array([iforest_average_path(n) for n in size])
    return depth + leaf[node]


def fit_forest(values: DataFrame, keys: Sequence[str], row_key: str, trees: int = 100, sample_size: int = 256,
               seed: int = 42) -> list[dict]:
    """Fit one forest per group of ``keys`` over column ``v``; returns the
    forests as plain dicts (bounded by trees x 2 sample_size nodes)."""
    keys = list(keys)
    pool_size = trees * sample_size
    x = values.withColumn("_h", F.xxhash64(F.lit(seed), F.col(row_key)))
    pool = positions(x, keys, "_h", [row_key]).where(F.col("pos") < pool_size).select(*keys, "v", "pos", "group_size")

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        v = pdf["v"].to_numpy(float)
        n = int(pdf["group_size"].iloc[0])
        psi = int(min(sample_size, n))
        rng = np.random.default_rng(seed)
        depth = int(np.ceil(np.log2(max(psi, 2))))
        out = []
        for t in range(trees):
            sample = v[rng.choice(len(v), size=psi, replace=False)] if len(v) > psi else v
            s, l, r, z = _grow(sample, rng, depth)
            out.append({**{k: pdf[k].iloc[0] for k in keys}, "tree": t, "psi": psi,
                        "split": s.tolist(), "left": l.tolist(), "right": r.tolist(), "size": z.tolist()})
        return pd.DataFrame(out)

    key_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in values.select(*keys).schema.fields)
    schema = (f"{key_ddl}, tree int, psi int, split array<double>, left array<long>, right array<long>, "
              f"size array<long>")
    forests = pool.groupBy(*keys).applyInPandas(grow, schema)
    return [r.asDict() for r in forests.collect()]


def score_forest(values: DataFrame, keys: Sequence[str], forests: list[dict]) -> DataFrame:
    """Add ``anomaly_score`` to rows with ``keys`` and value column ``v``."""
    keys = list(keys)
    grouped: dict[tuple, list] = {}
    for f in forests:
        k = tuple(f[c] for c in keys)
        grouped.setdefault(k, []).append((np.array(f["split"], float), np.array(f["left"]), np.array(f["right"]),
                                          np.array(f["size"]), f["psi"]))
    bc = values.sparkSession.sparkContext.broadcast(grouped)

    def run(batches):
        g = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            scores = np.full(len(pdf), np.nan)
            for k, idx in pdf.groupby(keys).indices.items():
                k = k if isinstance(k, tuple) else (k,)
                trees = g.get(tuple(k))
                if not trees:
                    continue
                x = pdf["v"].to_numpy(float)[idx]
                h = np.mean([_path_lengths(x, t[:4]) for t in trees], axis=0)
                c = iforest_average_path(trees[0][4])
                scores[idx] = 2.0 ** (-h / c) if c > 0 else 0.5
            yield pdf.assign(anomaly_score=scores)

    from pyspark.sql import types as T
    schema = T.StructType(list(values.schema.fields) + [T.StructField("anomaly_score", T.DoubleType())])
    return values.mapInPandas(run, schema)


def flag_top_share(scored: DataFrame, keys: Sequence[str], row_key: str, share: float = 0.1) -> DataFrame:
    """is_outlier for the ceil(share x n) highest scores per group, plus any
    value tied with the lowest of them."""
    keys = list(keys)
    ranked = positions(scored, keys, "anomaly_score", [row_key], descending=True)
    k = F.greatest(F.ceil(F.col("group_size") * share - 1e-9), F.lit(1))
    boundary = ranked.where(F.col("pos") == k - 1).select(*keys, F.col("anomaly_score").alias("_cut"))
    out = scored.join(boundary, keys, "left")
    return out.withColumn("is_outlier", F.coalesce(F.col("anomaly_score") >= F.col("_cut"), F.lit(False))).drop("_cut")
