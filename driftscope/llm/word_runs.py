"""Periodic runs of words: passages that repeat one sequence over and over.

A run is a stretch of words with a smallest period that no neighbouring word
extends.  Every run has a root that is the longest Lyndon word at its start,
in one of two opposite orders of the alphabet, so two candidates for each word
are enough.  Each is extended to both sides by the longest common extension of
two positions, which suffix trees of the words and of their reversal answer in
constant time.

The trees cover only stretches in which every pair of neighbours comes back
often enough for a run; in prose these are rare.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from driftscope.llm.shingles import blocks, scramble, word_hashes

#: A run has at least this many words and repeats its period this often.
SHORTEST, REPEATS = 6, 4
#: Words of short stretches that share one pair of trees.
TREE_WORDS = 1 << 14


class SuffixTree:
    """Ukkonen's suffix tree of a list of symbols that ends with a unique 0.

    ``leaf`` has the place of each suffix in the Euler tour of the tree, and
    ``rank`` and ``opposite`` its rank among all suffixes, for the order of the
    symbols and for the opposite one; 0 comes first in both.
    """

    def __init__(self, symbols: list[int]):
        self.size, self.width = len(symbols), max(symbols) + 1
        self._grow(symbols)
        self._tour()

    def _grow(self, symbols: list[int]) -> None:
        n, width = self.size, self.width
        start, end, link, edges = [0], [0], [0], {}
        node = edge = along = left = 0
        for i, symbol in enumerate(symbols):
            left, unlinked = left + 1, 0
            while left:
                if not along:
                    edge = i
                key = node * width + symbols[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(start)
                    start.append(i), end.append(n), link.append(0)
                    if unlinked:
                        link[unlinked], unlinked = node, 0
                else:
                    first = start[child]
                    span = min(end[child], i + 1) - first
                    if along >= span:
                        node, edge, along = child, edge + span, along - span
                        continue
                    if symbols[first + along] == symbol:
                        along += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    middle = len(start)
                    edges[key] = middle
                    edges[middle * width + symbol] = middle + 1
                    edges[middle * width + symbols[first + along]] = child
                    start += first, i
                    end += first + along, n
                    link += 0, 0
                    start[child] = first + along
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                left -= 1
                if node:
                    node = link[node]
                elif along:
                    along, edge = along - 1, i - left + 1
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        parent, self.symbol = np.divmod(keys[order], width)
        self.child = np.fromiter(edges.values(), np.int64, len(edges))[order]
        self.first = np.searchsorted(parent, np.arange(len(start) + 1))
        self.span = np.array(end) - np.array(start)

    def _tour(self) -> None:
        """Depths along the Euler tour, and tables of their minima."""
        n, first, span = self.size, self.first.tolist(), self.span.tolist()
        child, blank = self.child.tolist(), (self.symbol == 0).tolist()
        self.leaf = np.zeros(n, np.int64)
        ranks = []
        for opposite in (False, True):
            depths, suffixes, places, stack = [], [], [], [(0, 0)]
            while stack:
                node, depth = stack.pop()
                depths.append(depth)
                if node < 0:
                    continue
                a, b = first[node], first[node + 1]
                if a == b:
                    suffixes.append(n - depth)
                    places.append(len(depths) - 1)
                    continue
                below = child[a:b]
                if opposite:
                    below = below[:1] + below[:0:-1] if blank[a] else below[::-1]
                for c in reversed(below):
                    stack.append((-1, depth))
                    stack.append((c, depth + span[c]))
            ranks.append(np.argsort(suffixes))
            if not opposite:
                self.leaf[suffixes] = places
                self.minima = [np.array(depths, np.int32)]
        self.rank, self.opposite = ranks
        while (step := 1 << (len(self.minima) - 1)) * 2 <= len(self.minima[0]):
            self.minima.append(np.minimum(self.minima[-1][:-step], self.minima[-1][step:]))

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on; a and b differ."""
        low, high = np.minimum(self.leaf[a], self.leaf[b]), np.maximum(self.leaf[a], self.leaf[b]) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << int(k))])
        return out


def next_smaller(rank: list[int]) -> list[int]:
    """For each place the next one with a smaller value, or the end."""
    out, stack = [len(rank)] * len(rank), []
    for i in range(len(rank) - 1, -1, -1):
        while stack and rank[stack[-1]] > rank[i]:
            stack.pop()
        if stack:
            out[i] = stack[-1]
        stack.append(i)
    return out


def periodic_runs(symbols: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> np.ndarray:
    """(start, length, period) of all runs in a sequence of positive numbers."""
    n = len(symbols)
    known = (np.unique(symbols, return_inverse=True)[1] + 1).tolist()
    ahead, back = SuffixTree([*known, 0]), SuffixTree([*known[::-1], 0])
    found = [np.empty((0, 3), np.int64)]
    for rank in (ahead.rank, ahead.opposite):
        root = np.arange(n)
        after = np.array(next_smaller(rank.tolist())[:n], np.int64)
        root, after = root[after < n], after[after < n]
        right = ahead.extension(root, after)
        left = np.zeros(len(root), np.int64)
        inner = root > 0
        left[inner] = back.extension(n - root[inner], n - after[inner])
        period, length = after - root, after - root + left + right
        fits = length >= np.maximum(shortest, repeats * period)
        found.append(np.stack([root - left, length, period], 1)[fits])
    return np.unique(np.concatenate(found), axis=0)


def stretches(owner: np.ndarray, words: np.ndarray, shortest: int, repeats: int) -> list[tuple[int, int]]:
    """(first, end) of the stretches of words that can hold a run.

    A run that repeats its period r times has each pair of neighbours at least
    r - 1 times.
    """
    if len(words) < shortest:
        return []
    pairs = scramble(scramble(words[:-1] + owner[:-1].astype(np.uint64)) + words[1:])
    _, place, count = np.unique(pairs, return_inverse=True, return_counts=True)
    often = np.concatenate([[False], (count[place] >= repeats - 1) & (owner[:-1] == owner[1:]), [False]])
    first, end = np.flatnonzero(often[1:] & ~often[:-1]), np.flatnonzero(often[:-1] & ~often[1:])
    return [(a, b + 1) for a, b in zip(first.tolist(), end.tolist()) if b + 1 - a >= shortest]


def runs_of(owner: np.ndarray, words: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> np.ndarray:
    """(text number, start, length, period) of all runs, in this order.

    ``words`` are hashes of the words of several texts, each text in one piece.
    """
    parts, found = stretches(owner, words, shortest, repeats), [np.empty((0, 4), np.int64)]
    begins = np.searchsorted(owner, owner)
    while parts:
        chosen, size = [], 0
        while parts and (not chosen or size + parts[-1][1] - parts[-1][0] <= TREE_WORDS):
            chosen.append(parts.pop())
            size += chosen[-1][1] - chosen[-1][0] + 1
        places = np.concatenate([np.append(np.arange(a, b), -1) for a, b in chosen])
        symbols = np.unique(words[places], return_inverse=True)[1] + 1
        gaps = places < 0
        # Each gap is a word of its own, so no run reaches across it.
        symbols[gaps] = len(places) + 1 + np.arange(gaps.sum())
        runs = periodic_runs(symbols, shortest, repeats)
        first = places[runs[:, 0]]
        found.append(np.column_stack([owner[first], first - begins[first], runs[:, 1:]]))
    rows = np.concatenate(found)
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def without_repeats(text: str, runs: np.ndarray) -> str:
    """The words left when each run keeps its first period only."""
    words = text.encode().split()
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [w for w, dropped in zip(words, change.cumsum().tolist()) if not dropped]
    return b" ".join(words).decode()


RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())


@F.arrow_udf(StructType().add("runs", ArrayType(RUN)).add("collapsed", StringType()))
def text_runs(texts: pa.Array) -> pa.Array:
    texts, rows, collapsed = texts.cast(pa.string()).fill_null(""), [np.empty((0, 4), np.int64)], []
    for first, end in blocks(texts):
        part = texts.slice(first, end - first)
        found = runs_of(*word_hashes(part))
        limits = np.searchsorted(found[:, 0], np.arange(len(part) + 1)).tolist()
        collapsed += [without_repeats(t, found[a:b, 1:]) for t, a, b in zip(part.to_pylist(), limits, limits[1:])]
        rows.append(found + [first, 0, 0, 0])
    whole = np.concatenate(rows)
    ends = np.searchsorted(whole[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(whole[:, k])) for k in (1, 2, 3)], RUN.names)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), runs), pa.array(collapsed, pa.string())],
                                      ["runs", "collapsed"])


def find_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row.

    ``runs`` lists start, length and period of each run, in words from 0, by
    start and then period; ``collapsed`` has the words that remain when every
    run keeps its first period, joined by one space.  Words are told apart by
    hashes of 64 bits.  A null or blank text has no runs and an empty
    ``collapsed``.  Columns of these two names in ``docs`` are replaced.
    """
    row = F.struct(*docs.columns).alias("_row")
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(row, text_runs(F.col(text)).alias("_found")).select(*kept, "_found.runs", "_found.collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of the results, by ``doc_id``."""
    longest = F.element_at(F.array_sort("runs", lambda a, b: F.coalesce(
        F.nullif(F.signum(b["length"] - a["length"]), F.lit(0.0)), F.nullif(F.signum(a["start"] - b["start"]), F.lit(0.0)),
        F.signum(a["period"] - b["period"])).cast("int")), 1)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = find_runs(docs.select("doc_id", "text")).withColumn(
        "longest", F.when(F.size("runs") > 0, longest))
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
