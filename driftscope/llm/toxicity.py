"""Toxicity of texts by a small recurrent network over overlapping windows.

A word that several labelled texts share enters the network as a vector of its
own; every word also brings the mean vector of its character triples, so rare
spellings are not blank.  Gated recurrent units
read each window in both directions, attention weighs the words, and a text is
as toxic as its worst window.  Training knows labels of texts only: each turn
picks the worst windows of every labelled text and fits those.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from driftscope.llm.shingles import blocks, text_bytes, word_hashes

#: Words of a window, and from one window's start to the next one's.
WINDOW, STEP = 16, 12
TRIPLE_ROWS, WIDTH, HIDDEN = 1 << 12, 8, 8
#: Labelled texts that must share a word for it to have its own vector.
KNOWN_FROM = 4
#: Labelled texts that are fitted at most, by label.
MOST_TEXTS = {0: 2048, 1: 1024}
TURNS, WARM_UP, PICKED, BATCH, RATE = 10, 4, 2, 64, 0.01
#: Share of each weight that a step takes away: triples could learn texts by heart.
DECAY = {"words": 1e-3, "triples": 1e-1}


class Words(NamedTuple):
    """Distinct words: their hashes, and their triples one after another."""
    hashes: np.ndarray
    triples: np.ndarray
    sizes: np.ndarray


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """(text number, place in ``Words``) of every word, and the distinct words.

    Case and everything but letters and digits are ignored.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{N}]+", " ")
    plain = pc.binary_join_element_wise(pa.scalar(" "), plain, pa.scalar(" "), pa.scalar(""))
    owner, hashes = word_hashes(plain)
    data, _ = text_bytes(plain)
    inside = data != 32
    begins, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    known, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    sizes = (ends - begins)[first]
    start = np.repeat(begins[first] - np.concatenate([[0], sizes[:-1].cumsum()]), sizes) + np.arange(sizes.sum())
    wide = data.astype(np.uint32)
    triples = ((wide[start] << 16 | wide[start + 1] << 8 | wide[start + 2]) * np.uint32(2654435761)) >> np.uint32(20)
    return owner, place, Words(known, triples.astype(np.int64), sizes)


def windows(owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, word numbers) of windows that cover every word; -1 fills up."""
    first = np.searchsorted(owner, np.arange(texts + 1))
    sizes = np.diff(first)
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(texts), count)
    turn = np.arange(len(text)) - np.repeat(count.cumsum() - count, count)
    places = (first[text] + turn * STEP)[:, None] + np.arange(WINDOW)
    return text, np.where(places < first[text + 1][:, None], places, -1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def new_network(known: np.ndarray, seed: int = 1) -> dict[str, np.ndarray]:
    """Random weights; ``known`` are the sorted hashes of the words with a vector."""
    draw = np.random.default_rng(seed)
    shapes = {"words": (len(known) + 1, WIDTH), "triples": (TRIPLE_ROWS, WIDTH), "input": (2, 2 * WIDTH, 3 * HIDDEN), "bias": (2, 3 * HIDDEN),
              "state": (2, HIDDEN, 3 * HIDDEN), "attention": (2 * HIDDEN,), "out": (2 * HIDDEN,), "level": (1,)}
    scale = {"words": 0.05, "triples": 0.05, "bias": 0, "level": 0}
    return {k: (draw.normal(size=s) * scale.get(k, 0.35)).astype(np.float32) for k, s in shapes.items()} | {"known": known}


def rows_of(net: dict, words: Words) -> np.ndarray:
    """Row of each word in the table of vectors; the last row is for all others."""
    place = np.searchsorted(net["known"], words.hashes)
    return np.where(np.append(net["known"], np.uint64(0))[place] == words.hashes, place, len(net["known"]))


def word_vectors(net: dict, words: Words) -> np.ndarray:
    """One row for each distinct word, and a last row of zeros for no word."""
    out = np.zeros((len(words.hashes) + 1, 2 * WIDTH), net["words"].dtype)
    if len(words.hashes):
        out[:-1, :WIDTH] = net["words"][rows_of(net, words)]
        starts = words.sizes.cumsum() - words.sizes
        out[:-1, WIDTH:] = np.add.reduceat(net["triples"][words.triples], starts) / words.sizes[:, None]
    return out


def forward(net: dict, vectors: np.ndarray, chosen: np.ndarray, keep: bool = False):
    """Score of each window of word places ``chosen`` (-1: no word).

    With ``keep``, also what the backward pass needs.
    """
    n, steps = chosen.shape
    states, trace = np.zeros((steps, n, 2 * HIDDEN), vectors.dtype), []
    for side in (0, 1):
        gates = vectors @ net["input"][side] + net["bias"][side]
        h, past = np.zeros((n, HIDDEN), vectors.dtype), []
        for t in range(steps) if side == 0 else range(steps - 1, -1, -1):
            x, u = gates[chosen[:, t]], h @ net["state"][side]
            zr = sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
            if keep:
                past.append((t, h, z, r, new, u[:, 2 * HIDDEN:]))
            h = new + z * (h - new)
            states[t, :, side * HIDDEN:(side + 1) * HIDDEN] = h
        trace.append(past)
    weight = np.where(chosen.T >= 0, states @ net["attention"], -np.inf)
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = (weight[:, :, None] * states).sum(0)
    score = pooled @ net["out"] + net["level"]
    return (score, (states, weight, pooled, trace)) if keep else score


def slopes(net: dict, words: Words, vectors: np.ndarray, chosen: np.ndarray, target: np.ndarray, weight: np.ndarray) -> dict:
    """Gradient of the weighted log loss over some windows."""
    score, (states, share, pooled, trace) = forward(net, vectors, chosen, keep=True)
    error = (sigmoid(score) - target) * weight
    out = {"out": pooled.T @ error, "level": error.sum(keepdims=True)}
    d_pooled = error[:, None] * net["out"]
    d_share = (states * d_pooled).sum(2)
    d_raw = share * (d_share - (share * d_share).sum(0))
    out["attention"] = np.einsum("tn,tnh->h", d_raw, states)
    d_states = share[:, :, None] * d_pooled + d_raw[:, :, None] * net["attention"]
    d_vectors = np.zeros_like(vectors)
    out |= {k: np.zeros_like(net[k]) for k in ("input", "bias", "state", "words", "triples")}
    for side in (0, 1):
        d_gates, d_h = np.zeros((len(vectors), 3 * HIDDEN), vectors.dtype), 0
        for t, h, z, r, new, u in reversed(trace[side]):
            d_h = d_h + d_states[t, :, side * HIDDEN:(side + 1) * HIDDEN]
            d_new = d_h * (1 - z) * (1 - new * new)
            d_x = np.concatenate([d_h * (h - new) * z * (1 - z), d_new * u * r * (1 - r), d_new], 1)
            d_u = np.concatenate([d_x[:, :2 * HIDDEN], d_new * r], 1)
            np.add.at(d_gates, chosen[:, t], d_x)
            out["state"][side] += h.T @ d_u
            d_h = d_h * z + d_u @ net["state"][side].T
        out["input"][side], out["bias"][side] = vectors.T @ d_gates, d_gates.sum(0)
        d_vectors += d_gates @ net["input"][side].T
    used = np.unique(chosen[chosen >= 0])
    np.add.at(out["words"], rows_of(net, words)[used], d_vectors[used, :WIDTH])
    starts, sizes = (words.sizes.cumsum() - words.sizes)[used], words.sizes[used]
    each = np.repeat(starts - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())
    np.add.at(out["triples"], words.triples[each], np.repeat(d_vectors[used, WIDTH:] / sizes[:, None], sizes, axis=0))
    return out


def worst(text: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` highest windows of each text."""
    order = np.lexsort((-score, text))
    first = np.searchsorted(text[order], text[order])
    return order[np.arange(len(order)) - first < most]


def train(texts: pa.Array, labels: np.ndarray, seed: int = 1) -> dict[str, np.ndarray]:
    """Fit a network to texts with labels 0 and 1."""
    owner, place, words = read_words(texts)
    text, places = windows(owner, len(texts))
    word, at = np.divmod(np.unique(place * np.int64(len(texts)) + owner), max(len(texts), 1))
    seen, bad = np.bincount(word, minlength=len(words.hashes)), np.bincount(word, labels[at], len(words.hashes))
    net, draw = new_network(words.hashes[seen >= KNOWN_FROM], seed), np.random.default_rng(seed)
    if not len(text) or labels.min() == labels.max():
        net["out"][:] = 0
        net["level"][:] = 0 if not len(labels) else 4 * labels.mean() - 2
        return net
    chosen = np.where(places >= 0, np.append(place, -1)[places], -1)
    # The first windows are picked by the word that texts with label 1 favour most.
    odds = np.log((bad + 1) / (seen - bad + 1))
    score = np.append(odds, -np.inf)[chosen].max(1) + 1e-6 * draw.random(len(text))
    mean, square = ({k: np.zeros_like(v) for k, v in net.items() if k != "known"} for _ in range(2))
    step = 0
    for turn in range(TURNS):
        if turn >= WARM_UP:
            vectors = word_vectors(net, words)
            score = np.concatenate([forward(net, vectors, chosen[i:i + 4096]) for i in range(0, len(chosen), 4096)])
        picked = draw.permutation(worst(text, score, PICKED))
        for i in range(0, len(picked), BATCH):
            some = picked[i:i + BATCH]
            local, inner = np.unique(chosen[some], return_inverse=True)
            local, inner = (local[1:], inner - 1) if local[0] < 0 else (local, inner)
            starts, sizes = (words.sizes.cumsum() - words.sizes)[local], words.sizes[local]
            each = np.repeat(starts - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())
            part = Words(words.hashes[local], words.triples[each], sizes)
            found = slopes(net, part, word_vectors(net, part), inner.reshape(len(some), -1), labels[text[some]].astype(np.float32),
                           np.full(len(some), 1 / len(some), np.float32))
            step += 1
            for k, g in found.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                net[k] *= 1 - DECAY.get(k, 0)
                net[k] -= RATE * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
    return net


def text_scores(net: dict, texts: pa.Array) -> np.ndarray:
    """Toxicity of each text from 0 to 1; 0 without a word."""
    owner, place, words = read_words(texts)
    text, places = windows(owner, len(texts))
    out, vectors, place = np.full(len(texts), -np.inf), word_vectors(net, words), np.append(place, -1)
    for i in range(0, len(text), 4096):
        np.maximum.at(out, text[i:i + 4096], forward(net, vectors, place[places[i:i + 4096]]))
    return sigmoid(out)


def fit_toxicity(labelled: DataFrame, order: Column, label: str = "label", text: str = "text") -> dict[str, np.ndarray]:
    """Train on at most MOST_TEXTS texts of each label, first by ``order``.

    Rows whose label is null or whose text is null or empty are left out.
    """
    rows = labelled.where(F.col(label).isin(0, 1) & (F.length(text) > 0)).select(
        F.col(label).alias("y"), order.alias("o"), F.col(text).alias("t"))
    rows = [r for y, most in MOST_TEXTS.items() for r in rows.where(F.col("y") == y).orderBy("o", "t").limit(most).collect()]
    return train(pa.array([r["t"] for r in rows], pa.string()), np.array([r["y"] for r in rows], np.int64))


def score_toxicity(docs: DataFrame, net: dict[str, np.ndarray], text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1: the toxicity of the text's worst window.

    Every word of a text lies in a window.  A null text, or one without letters
    and digits, scores 0.  Other columns pass unchanged, and a column already
    named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf(DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        return pa.array(np.concatenate([np.empty(0), *(text_scores(shared.value, texts.slice(a, b - a)) for a, b in blocks(texts))]))

    return docs.withColumn(score, scored(F.col(text)))
