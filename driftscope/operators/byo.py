"""Score rows with any caller-supplied Python model object that has
``predict`` and optionally ``predict_proba`` (NumPy in, NumPy out).

The object is broadcast once and applied per Arrow batch in
``mapInPandas``; rows never pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def score_with_model(df: DataFrame, model, feature_cols: Sequence[str], keep: Sequence[str],
                     positive_index: int = 1) -> DataFrame:
    """Add ``prediction`` and ``probability`` (class ``positive_index``,
    null without predict_proba) to ``keep`` columns.  The model travels in
    the task closure (cloudpickle), so its class needs no installation on
    the executors."""
    cols = list(feature_cols)
    keep = list(keep)

    def run(batches):
        m = model
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[cols].to_numpy(dtype=float)
            out = pdf[keep].copy()
            out["prediction"] = np.asarray(m.predict(x), dtype=float)
            if hasattr(m, "predict_proba"):
                out["probability"] = np.asarray(m.predict_proba(x), dtype=float)[:, positive_index]
            else:
                out["probability"] = np.nan
            yield out

    fields = [f for f in df.schema.fields if f.name in keep]
    schema = T.StructType(fields + [T.StructField("prediction", T.DoubleType()),
                                    T.StructField("probability", T.DoubleType())])
    return df.select(*keep, *cols).mapInPandas(run, schema)


class NearestCentroidModel:
    """A small caller-side classifier: class centroids of standardised
    features, probabilities from a softmax of negative distances."""

    def __init__(self, classes: Sequence[float], centroids: np.ndarray, mean: np.ndarray, scale: np.ndarray):
        self.classes = np.asarray(classes, dtype=float)
        self.centroids = np.asarray(centroids, dtype=float)
        self.mean = np.asarray(mean, dtype=float)
        self.scale = np.where(np.asarray(scale, dtype=float) > 0, scale, 1.0)

    def _z(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) / self.scale
        return np.where(np.isnan(z), 0.0, z)

    def predict_proba(self, x: np.ndarray) -> np.ndarray:
        d = ((self._z(x)[:, None, :] - self.centroids[None, :, :]) ** 2).sum(axis=2)
        e = np.exp(-(d - d.min(axis=1, keepdims=True)))
        return e / e.sum(axis=1, keepdims=True)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.classes[np.argmax(self.predict_proba(x), axis=1)]
