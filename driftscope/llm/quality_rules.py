"""Quality rules as voters of unknown accuracy.

Each rule looks at one property of a text and votes to accept it, to reject it
or not at all.  How often each rule accepts and rejects good and bad texts is
estimated from all votes by expectation-maximisation, without labels, and a
text is kept by its posterior probability of being good, not because it passes
every rule.  Texts stay inside Spark expressions; only the counts of the vote
patterns, at most three to the power of the number of rules, are gathered.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
ROUNDS = 30
#: Added to every count before rates are taken.
PRIOR_VOTES = 1.0
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def bound(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The longest runs without ASCII white space."""
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(F.translate(x, SPACES, " " * len(SPACES))) != "")
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside windows of ``window`` words that occur at least twice."""

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours after sorting by hash and position.
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        found = bound(ordered, lambda s: F.array_sort(F.transform(F.filter(s, lambda x, k: (
            (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))), lambda x: x["i"])))
        reach = bound(found, lambda p: F.transform(p, lambda x, k: F.least(
            F.lit(window), F.coalesce(F.get(p, k + 1) - x, F.lit(window)))))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

    hashes = bound(words, lambda w: F.transform(
        F.when(F.size(w) >= window, F.sequence(F.lit(0), F.size(w) - window)),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)])))
    return F.coalesce(bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))),
                      F.lit(0)).cast("bigint")


def metrics(text: Column) -> Column:
    """A struct of METRICS; a null text has no words."""
    whole = F.coalesce(text, F.lit(""))
    return bound(words_of(whole), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.translate(whole, " " + SPACES, "")).cast("bigint").alias("word_chars"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        repeated_lines(whole).alias("n_dup_lines"), repeated_words(w).alias("n_repeat_words")))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns METRICS to every row, replacing any of these names."""
    return docs.withColumn("_m", metrics(F.col(text))).withColumns({c: F.col("_m")[c] for c in METRICS}).drop("_m")


def failed_base(m=F.col) -> Column:
    """Too few words, or over a fifth of them repeated in windows.

    ``m`` gives a metric by its name: a column, or a field of a struct.
    """
    return (m("n_words") < 10) | (100 * m("n_repeat_words") > 20 * m("n_words"))


def _vote(accept: Column, reject: Column) -> Column:
    return F.when(reject, -1).when(accept, 1).otherwise(0)


def rules(m=F.col) -> dict[str, Column]:
    """Votes by rule: 1 accepts, -1 rejects, 0 abstains."""
    words = F.greatest(m("n_words"), F.lit(1))
    length, symbols, repeats = m("word_chars") / words, m("n_symbols") / words, m("n_repeat_words") / words
    return {
        "enough_words": _vote(m("n_words") >= 40, m("n_words") < 10),
        "word_length": _vote(length.between(3, 10), (length < 2) | (length > 20)),
        "few_symbols": _vote(symbols <= 0.02, symbols > 0.1),
        "symbol_density": _vote(m("n_symbols") <= 0.01 * m("word_chars"), m("n_symbols") > 0.05 * m("word_chars")),
        "new_lines": _vote(m("n_dup_lines") == 0, m("n_dup_lines") * 20 > words),
        "new_words": _vote(repeats <= 0.02, repeats > 0.2),
    }


def pattern(m=F.col) -> Column:
    """All votes on a text as one string."""
    return F.concat_ws(",", *rules(m).values())


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = ROUNDS) -> dict[tuple[int, ...], float]:
    """Posterior probability of being good for each pattern of votes.

    Starts from "a text is bad if any rule rejects it".  A rule may tell
    nothing, but never the opposite of its vote: accepting is no likelier for
    bad texts, rejecting no likelier for good ones, and abstaining tells
    nothing.  So a text that no rule rejects is never less likely to be good
    than texts are in general.
    """
    good = {p: 0.01 if -1 in p else 0.99 for p in patterns}
    for _ in range(rounds if patterns else 0):
        mass = {True: PRIOR_VOTES * 2, False: PRIOR_VOTES}
        for p, n in patterns.items():
            mass[True] += n * good[p]
            mass[False] += n * (1 - good[p])
        weight = []
        for rule in range(len(next(iter(patterns)))):
            rate = {}
            for vote in (-1, 1):
                yes = PRIOR_VOTES + sum(n * good[p] for p, n in patterns.items() if p[rule] == vote)
                no = PRIOR_VOTES + sum(n * (1 - good[p]) for p, n in patterns.items() if p[rule] == vote)
                rate[vote] = log(yes / (mass[True] + 3 * PRIOR_VOTES)) - log(no / (mass[False] + 3 * PRIOR_VOTES))
            weight.append({-1: min(0.0, rate[-1]), 0: 0.0, 1: max(0.0, rate[1])})
        base = max(0.0, log(mass[True] / mass[False]))
        good = {p: 1 / (1 + exp(-max(-50.0, min(50.0, base + sum(w[v] for w, v in zip(weight, p)))))) for p in patterns}
    return good


def posterior(patterns: DataFrame) -> Column:
    """Quality by the vote pattern in column ``votes``, estimated from all rows."""
    counts = {tuple(map(int, r["votes"].split(","))): r["count"] for r in patterns.groupBy("votes").count().collect()}
    pairs = [x for p, q in estimate(counts).items() for x in (F.lit(",".join(map(str, p))), F.lit(q))]
    return F.create_map(*(pairs or [F.lit(""), F.lit(1.0)]))


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior) and ``kept``.

    ``measured`` has the columns METRICS.  A row is kept if it passes the base
    rules and is more likely good than bad.
    """
    known = posterior(measured.select(pattern().alias("votes")))
    return (measured.withColumn("base_failed", failed_base()).withColumn("quality", F.try_element_at(known, pattern()))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") > 0.5)))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text is kept, with the columns of ``docs``.

    The texts are measured twice, for the estimates and for the verdicts, and
    never shuffled.
    """
    known = posterior(docs.select(bound(metrics(F.col(text)), lambda x: pattern(x.getField)).alias("votes")))
    return docs.where(bound(metrics(F.col(text)), lambda x: ~failed_base(x.getField) & (
        F.try_element_at(known, pattern(x.getField)) > 0.5)))
