"""Periodic runs, turn repair and toxicity against plain versions, on made-up rows."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from driftscope.llm import toxicity, turn_repair, word_runs


def plain_runs(words, shortest, repeats):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, period))
            if end > start and length >= max(shortest, repeats * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("limits", [(6, 4), (2, 2)])
def test_runs_equal_brute_force(limits):
    draw = np.random.default_rng(4)
    for turn in range(300):
        words = np.concatenate([draw.integers(0, 3, draw.integers(0, 20)), np.tile(draw.integers(0, 3, 1 + turn % 5), draw.integers(0, 9))])
        found = word_runs.runs_of(np.zeros(len(words), np.int64), words.astype(np.uint64), *limits)
        assert [tuple(r[1:]) for r in found.tolist()] == plain_runs(words.tolist(), *limits)


def test_runs_of_odd_and_very_long_texts(spark):
    long = " ".join(f"w{i}" for i in range(150_000)) + " a b" * 50_000
    texts = [None, "", " \n", "x " * 7, "x x x x x", "one two\tthree " * 4 + "end", long]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, text string, runs string")
    found = {r.id: ([tuple(x) for x in r.runs], r.collapsed) for r in word_runs.find_runs(rows).collect()}
    assert [found[i] for i in range(6)] == [([], "")] * 3 + [
        ([(0, 7, 1)], "x"), ([], "x x x x x"), ([(0, 12, 3)], "one two three end")]
    assert found[6] == ([(150_000, 100_000, 2)], long[:len(long) - 4 * 49_999])
    assert word_runs.find_runs(rows.limit(0)).count() == 0
    digests = word_runs.run_digests(rows.select(F.col("id").alias("doc_id"), "text")).orderBy("doc_id").collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in digests[4:6]] == [(0, None, None, None, None), (1, 0, 12, 3, 4000)]


def plain_repair(roles, faults):
    """The least (cost, edits, roles) of all edits, by trying them."""
    best, open_ways = (4 * len(roles), "D" * len(roles), ""), [(0, 0, "", "")]
    while open_ways:
        cost, i, edits, out = open_ways.pop()
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", out):
            continue
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", out):
            best = min(best, (cost, edits, out))
        if i < len(roles):
            open_ways.append((cost + 4, i + 1, edits + "D", out))
            if faults[i] in ".t":
                cut = 3 * (faults[i] == "t")
                open_ways.append((cost + cut, i + 1, edits + "K", out + roles[i]))
                open_ways += [(cost + cut + 3, i + 1, edits + "R", out + r) for r in "ua"]
        open_ways += [(cost + 3, i, edits + "I", out + r) for r in "ua"]
    return best


def test_repairs_equal_an_exhaustive_search():
    draw = np.random.default_rng(2)
    for turn in range(300):
        roles, faults = ("".join(draw.choice(list(letters), turn % 6)) for letters in ("suaax", "...tbd"))
        assert turn_repair.cheapest(roles, faults) == plain_repair(roles, faults)


def test_repair_of_damaged_conversations(spark):
    # Made-up turns.
    chats = [(1, [(0, "system", "Be kind."), (1, "user", "Hi."), (1, "user", "Hi."), (3, "assistant", "Yes")]),
             (2, [(None, None, None), (5, "user", "Why?"), (4, "user", "Who?")]), (3, []), (4, None),
             (5, [(k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(600) if k != 300])]
    rows = spark.createDataFrame([(*c, "old") for c in chats],
                                 "conv_id long, turns array<struct<turn: long, role: string, text: string>>, cost string")
    found = {r.conv_id: r for r in turn_repair.repair_conversations(rows).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (1, 0, 1, 1, 1, 7, "KKDK")
    assert [tuple(t) for t in one.repaired] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Yes")]
    assert (found[2].gaps, found[2].blank, found[2].cost, found[2].audit) == (0, 1, 7, "DKR")
    assert all((found[i].cost, found[i].audit, found[i].repaired) == (0, "", []) for i in (3, 4))
    assert (found[5].gaps, found[5].cost, len(found[5].repaired)) == (1, 3, 600)


def test_network_slopes_equal_small_differences():
    owner, place, words = toxicity.read_words(pa.array(["Some odd words, here!", "more odd words again and again", ""]))
    text, places = toxicity.windows(owner, 3)
    chosen = np.where(places >= 0, np.append(place, -1)[places], -1)
    net = {k: v if k == "known" else v.astype(float) for k, v in toxicity.new_network(words.hashes[::2]).items()}
    target, weight = np.array([1.0, 0.0]), np.array([0.5, 0.7])

    def loss(changed):
        score = toxicity.forward(changed, toxicity.word_vectors(changed, words), chosen)
        return (weight * (np.log1p(np.exp(score)) - target * score)).sum()

    slopes = toxicity.slopes(net, words, toxicity.word_vectors(net, words), chosen, target, weight)
    for name, slope in slopes.items():
        spot = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        both = []
        for change in (1e-5, -1e-5):
            moved = net[name].copy()
            moved[spot] += change
            both.append(loss(net | {name: moved}))
        assert slope[spot] == pytest.approx((both[0] - both[1]) / 2e-5, rel=1e-4)


def test_toxicity_of_held_out_texts(spark):
    data = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    labels = spark.read.parquet(data + "/labels.parquet")
    rows = spark.read.parquet(data + "/documents.parquet").join(labels, "doc_id").select("doc_id", "text", F.col("toxic").alias("label"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    net = toxicity.fit_toxicity(rows.where(~held), F.col("doc_id"))
    scored = toxicity.score_toxicity(rows.where(held), net).collect()
    assert np.mean([r.score >= 0.5 for r in scored if r.label == 1]) > 0.85
    assert np.mean([r.score >= 0.5 for r in scored if r.label == 0]) < 0.03


def test_toxicity_of_odd_texts(spark):
    # Made-up texts.
    rows = [(f"you {w} person number{i}", y) for i in range(40) for w, y in (("kind", 0), ("vile", 1))]
    net = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"), F.lit(1))
    odd = [None, "", "?!", "w " * 1_000_000 + "you vile person", "you kind person"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd)], "id int, text string, score string")
    scores = [r.score for r in toxicity.score_toxicity(docs, net).orderBy("id").collect()]
    assert scores[:3] == [0, 0, 0] and scores[3] > 0.5 > scores[4]
    assert toxicity.score_toxicity(docs.limit(0), net).count() == 0
    untaught = toxicity.fit_toxicity(spark.createDataFrame([], "text string, label int"), F.lit(1))
    assert toxicity.score_toxicity(docs, untaught).count() == 5
