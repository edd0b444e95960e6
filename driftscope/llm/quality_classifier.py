"""Text quality by the votes of similar labelled texts.

Texts become counts of hashed byte triples and a term for how much of the text
repeats itself, weighted by rarity and projected to a latent space fitted on
labelled texts.  Every text is compared with all
labelled vectors, block by block and exactly; its nearest neighbours vote with
the weight of their similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from driftscope.llm.shingles import blocks, shingles, text_bytes

TRIPLES, DIMENSIONS = 1024, 48
#: Shares of repeated five-word sequences at which the next term begins.
REPEATED = np.array([0.002, 0.02, 0.1, 0.3])
FEATURES = TRIPLES + len(REPEATED) + 1
#: Labelled texts that vote; the fit and the broadcast vectors have this bound.
LABELLED_TEXTS = 8192
NEIGHBOURS = 25


class Neighbours(NamedTuple):
    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(texts: pa.Array) -> np.ndarray:
    """Damped counts of hashed byte triples, and a term for repetition.

    The latter weighs half as much as all triples together.
    """
    data, starts = text_bytes(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    if len(data) < 3:
        return out
    wide = data.astype(np.uint32)
    triple = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
    place = ((triple * np.uint32(2654435761)) >> np.uint32(22)).astype(np.int64)
    for i, (a, b) in enumerate(zip(starts, starts[1:])):
        if b - a >= 3:
            out[i, :TRIPLES] = np.bincount(place[a:b - 2], minlength=TRIPLES)
    out = np.log1p(out)
    owner, _, counts = shingles(texts)
    total = np.bincount(owner, counts, len(texts))
    share = 1 - np.bincount(owner, minlength=len(texts)) / np.maximum(total, 1)
    level = TRIPLES + np.searchsorted(REPEATED, share, "right")
    out[np.arange(len(texts)), level] = np.where(total > 0, np.linalg.norm(out, axis=1) / 2, 0)
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, size, out=np.zeros_like(rows), where=size > 0)


@F.arrow_udf(BinaryType())
def text_features(texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.string()).fill_null("")
    return pa.array([row.astype(np.float16).tobytes() for a, b in blocks(texts)
                     for row in term_counts(texts.slice(a, b - a))], pa.binary())


def fit_neighbours(labelled: DataFrame, order: Column, label: str = "label", text: str = "text") -> Neighbours:
    """Latent vectors of at most LABELLED_TEXTS labelled rows, first by ``order``.

    Rows without a label are left out.
    """
    rows = (labelled.where(F.col(label).isNotNull()).select(order.alias("o"), F.col(label).alias("y"), F.col(text).alias("t"))
            .orderBy("o", "y", "t").limit(LABELLED_TEXTS).select("y", text_features("t").alias("x")).collect())
    x = np.array([np.frombuffer(r["x"], np.float16) for r in rows], np.float32).reshape(-1, FEATURES)
    rarity = np.log((1 + len(x)) / (1 + (x > 0).sum(0))).astype(np.float32) + 1
    scaled = unit(x * rarity)
    _, vectors = np.linalg.eigh((scaled.T @ scaled).astype(np.float64))
    projection = vectors[:, -DIMENSIONS:].astype(np.float32)
    return Neighbours(rarity, projection, unit(scaled @ projection), np.array([r["y"] for r in rows], np.float32))


def vote(model: Neighbours, features: np.ndarray) -> np.ndarray:
    """Share of label 1 among the nearest neighbours, by similarity."""
    usual = float(model.labels.mean()) if len(model.labels) else 0.5
    if not len(model.labels):
        return np.full(len(features), usual)
    near = unit(unit(features * model.rarity) @ model.projection) @ model.vectors.T
    k = min(NEIGHBOURS, near.shape[1])
    chosen = np.argpartition(near, -k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(near, chosen, 1), 0).astype(np.float64) ** 4
    total = weight.sum(1)
    return np.where(total > 0, (weight * model.labels[chosen]).sum(1) / np.where(total > 0, total, 1), usual)


def score_texts(docs: DataFrame, model: Neighbours, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1: how far similar texts have label 1.

    A null or empty text resembles nothing and gets the share of label 1 among
    all labelled texts.  Other columns pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf(DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        held, texts = Neighbours(*shared.value), texts.cast(pa.string()).fill_null("")
        out = [np.empty(0)]
        for a, b in blocks(texts):
            for c in range(a, b, 512):
                out.append(vote(held, term_counts(texts.slice(c, min(b, c + 512) - c))))
        return pa.array(np.clip(np.concatenate(out), 0, 1))

    return docs.withColumn(score, scored(F.col(text)))
