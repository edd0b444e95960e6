"""Nearest-neighbour imputation with NaN-aware Euclidean distance.

Incomplete rows and donors meet in pairs of blocks; each task computes the
distances of one pair with NumPy and keeps the best ``k`` donors per missing
cell, and a window merges the blocks.  Exact for any number of donors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftscope.operators.blocks import paired_blocks

#: Sizes of the blocks that a task compares.
ROWS_PER_BLOCK, DONORS_PER_BLOCK = 1_024, 8_192


def nan_euclidean(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances rows(a) x rows(b): sqrt(d / p x s), s the squared differences
    over the p columns present in both, d the column count; inf when p = 0."""
    d = a.shape[1]
    ma, mb = ~np.isnan(a), ~np.isnan(b)
    a0, b0 = np.where(ma, a, 0.0), np.where(mb, b, 0.0)
    p = ma.astype(float) @ mb.T.astype(float)
    s = (a0 ** 2) @ mb.T.astype(float) + ma.astype(float) @ (b0 ** 2).T - 2 * a0 @ b0.T
    s = np.maximum(s, 0.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        dist = np.sqrt(d / p * s)
    dist[p == 0] = np.inf
    return dist


def first_by_distance(dist: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` smallest finite distances, ties by smaller id.

    Only the nearest and their ties are put in order.
    """
    near = np.flatnonzero(np.isfinite(dist))
    if len(near) > k:
        near = near[dist[near] <= np.partition(dist[near], k - 1)[k - 1]]
    return near[np.lexsort((ids[near], dist[near]))[:k]]


def knn_impute(rows: DataFrame, group_col: str, key: str, columns_col: str, values_col: str, k: int = 5,
               block: int = DONORS_PER_BLOCK) -> DataFrame:
    """(key, group, column_name, imputed_value) for every null cell.

    ``rows``: one row per record with ``group_col``, ``key``, the group's
    column names (array) and values (array<double>, null for missing).
    """
    incomplete = rows.where(F.exists(values_col, lambda v: v.isNull()))
    names = ["row", "column", "dist", "donor", "donor_value"]

    def matrix(part: pd.DataFrame) -> np.ndarray:
        return np.array([[np.nan if x is None else float(x) for x in values] for values in part[values_col]])

    def nearest(part: pd.DataFrame, donors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(part) and len(donors):
            ids, known, given = donors[key].to_numpy(np.int64), matrix(donors), matrix(part)
            giving = [np.flatnonzero(has) for has in ~np.isnan(known.T)]
            for row, values, dist in zip(part[key], given, nan_euclidean(given, known)):
                dist[ids == row] = np.inf
                for c in np.flatnonzero(np.isnan(values)):
                    out += [(row, c, dist[j], ids[j], known[j, c]) for j in giving[c][first_by_distance(dist[giving[c]], ids[giving[c]], k)]]
        return pd.DataFrame(out, columns=names)

    pairs = paired_blocks(incomplete.select(group_col, key, columns_col, values_col), rows.select(group_col, key, values_col),
                          group_col, key, key, ROWS_PER_BLOCK, block)
    found = pairs.applyInPandas(nearest, "row long, column int, dist double, donor long, donor_value double")
    # At most k candidates of each block of donors reach this window.
    w = Window.partitionBy("row", "column").orderBy("dist", "donor")
    best = found.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    imputed = best.groupBy("row", "column").agg(F.avg("donor_value").alias("imputed_value"))
    cells = incomplete.select(key, group_col, columns_col, F.posexplode(values_col).alias("column", "_v")).where("_v IS NULL")
    return cells.withColumnRenamed(key, "row").join(imputed, ["row", "column"], "left").select(
        F.col("row").alias(key), group_col, F.get(columns_col, "column").alias("column_name"), "imputed_value")
