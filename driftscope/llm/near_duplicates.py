"""Near-duplicate texts by weighted minimum hashing.

Every five-word sequence of a text arrives at its signature again and again,
at the times of a Poisson process whose rate is the sequence's weight.  An
arrival falls on a random slot, and each slot keeps the earliest.  Once all
slots are taken, later arrivals cannot matter and the sequence stops.  Two
texts agree on a slot as often as their probability Jaccard similarity says.

Groups of slots form bands.  Two texts that share a band are compared by their
whole sets of sequences, or proven to be unlike, or known to be linked through
others; links of at least the asked similarity are followed to groups.  Exact
copies count as one text throughout.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from driftscope.llm.components import connected_components, relabelled
from driftscope.llm.shingles import WORDS, blocks, scramble, shingles
from driftscope.plans import frames
from driftscope.session import materialize, stored

SLOTS = 128
#: 48 bands of 8 slots find 99.9% of pairs with similarity 0.8.
BANDS, BAND_SLOTS = 48, 8
SIMILARITY = 0.8
#: Bits to flip before texts are ordered: each gives a band another first text.
ORDERS = (0, -1, 0x5A3C96F00FC3A569)
#: Texts compared together have about this many sequences, each text counting as TEXT_COST more.
CELL_COST, TEXT_COST = 1 << 20, 256
#: Sequences entered into bitmaps at a time; a worker holds several numbers for each.
MAPPED = 1 << 16
#: Larger tables are joined by shuffle: several broadcasts are alive at a time, and all pass through the driver.
BROADCAST_ROWS = 50_000


def broadcast_small(df: DataFrame) -> DataFrame:
    return frames.broadcast_small(df, BROADCAST_ROWS)


def signatures(owner: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """One row of SLOTS sequence hashes for each text; zeros without words.

    A sequence weighs one plus the logarithm of its count.
    """
    times = np.full(texts * SLOTS, np.inf)
    kept = np.zeros(texts * SLOTS, np.uint64)
    rate, now = 1 + np.log(counts), np.zeros(len(owner))
    turn = 0
    while len(owner):
        turn += 1
        random = scramble(hashes + np.uint64(turn * 0xD1342543DE82EF95 % (1 << 64)))
        now = now - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / rate
        slot = owner * SLOTS + (scramble(random) >> np.uint64(57)).astype(np.int64)
        np.minimum.at(times, slot, now)
        first = times[slot] == now
        kept[slot[first]] = hashes[first]
        on = now < times.reshape(texts, SLOTS).max(1)[owner]
        owner, hashes, rate, now = owner[on], hashes[on], rate[on], now[on]
    return kept.reshape(texts, SLOTS)


def band_keys(rows: np.ndarray) -> np.ndarray:
    """BANDS keys for each signature; each band draws its slots anew."""
    draw = np.random.default_rng(5)
    out = np.empty((len(rows), BANDS), np.uint64)
    for band in range(BANDS):
        chosen = rows[:, draw.permutation(SLOTS)[:BAND_SLOTS]]
        weights = draw.integers(1, 1 << 63, BAND_SLOTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        out[:, band] = scramble((scramble(chosen) * weights).sum(1, dtype=np.uint64) + np.uint64(band))
    return out


@F.arrow_udf(ArrayType(LongType()))
def text_bands(texts: pa.Array) -> pa.Array:
    pa.default_memory_pool().release_unused()
    keys, sizes = [np.empty(0, np.uint64)], []
    texts = texts.cast(pa.string())
    for first, end in blocks(texts):
        part = texts.slice(first, end - first)
        owner, hashes, counts = shingles(part)
        some = np.bincount(owner, minlength=len(part)) > 0
        keys.append(band_keys(signatures(owner, hashes, counts, len(part))[some]).ravel())
        sizes.append(some * BANDS)
    ends = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64)))


@F.arrow_udf(ArrayType(IntegerType()))
def text_shingles(texts: pa.Array) -> pa.Array:
    pa.default_memory_pool().release_unused()
    found, sizes = [np.empty(0, np.int32)], []
    texts = texts.cast(pa.string())
    for first, end in blocks(texts):
        part = texts.slice(first, end - first)
        owner, hashes, _ = shingles(part)
        found.append((hashes >> np.uint64(12)).astype(np.uint32).view(np.int32))
        sizes.append(np.bincount(owner, minlength=len(part)))
    ends = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))


def linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(a, b): digests of those ``pairs`` (t_a, t_b) that are similar enough."""
    a, b = (sets.select(*[F.col(c).alias(f"{c}_{side}") for c in sets.columns]) for side in "ab")
    shared = F.size(F.array_intersect("words_a", "words_b"))
    return (pairs.join(b, "t_b").join(a, "t_a")
            .where(shared >= similarity * (F.size("words_a") + F.size("words_b") - shared))
            .select(F.col("digest_a").alias("a"), F.col("digest_b").alias("b")))


def families(members: DataFrame) -> DataFrame:
    """(g, t, root): the texts that may have a near duplicate in another component.

    ``members`` has (band, t, root).  Roots that meet in a band belong to one
    family ``g``, and so do all roots that others connect in this way.
    """
    bands = members.groupBy("band").agg(F.min("root").alias("a"), F.max("root").alias("last")).where("a < last").select("band", "a")
    parted = stored(members.join(broadcast_small(stored(bands)), "band").select("t", "root", "a").distinct())
    names = stored(connected_components(parted.select("a", F.col("root").alias("b")).distinct()))
    return stored(parted.select("t", "root").distinct().join(broadcast_small(names), F.col("root") == F.col("node"))
                       .select(F.xxhash64("component").alias("g"), "t", "root"))


def parities(owner: np.ndarray, sequences: np.ndarray, texts: int, bits: int) -> np.ndarray:
    """One bitmap for each text: which of ``bits`` places an odd number of its sequences falls on.

    Two bitmaps never differ in more places than the texts have sequences of their own.
    """
    maps = np.zeros(texts * bits // 64, np.uint64)
    for at in range(0, len(owner), MAPPED):
        place = scramble(sequences[at:at + MAPPED].astype(np.uint64)) % np.uint64(bits)
        np.bitwise_xor.at(maps, owner[at:at + MAPPED] * (bits // 64) + (place >> np.uint64(6)).astype(np.int64),
                          np.uint64(1) << (place & np.uint64(63)))
    return maps.reshape(texts, bits // 64)


def links_of_cells(texts: pa.Table, similarity: float) -> pa.Table:
    """(a, b): links that join all roots with similar texts, between two sides or within one.

    ``texts`` has (right, root, words).  Bitmaps rule out most pairs; the whole
    sets of sequences decide on the others, unless links found so far join them.
    """
    pa.default_memory_pool().release_unused()
    texts = texts.sort_by("right").combine_chunks()
    words, roots = texts["words"].combine_chunks(), texts["root"].combine_chunks().dictionary_encode()
    sizes = words.value_lengths().to_numpy().astype(np.int64)
    ends, words = sizes.cumsum(), words.flatten().to_numpy()
    bits = max(512, 1 << int(4 * sizes.max() - 1).bit_length())
    maps = parities(np.repeat(np.arange(len(sizes)), sizes), words, len(sizes), bits)
    names, label = roots.dictionary, roots.indices.to_numpy().copy()
    left = len(sizes) - int(texts["right"].to_numpy().sum())
    apart, found = (1 - similarity) / (1 + similarity), []
    for i in range(left):
        start = i + 1 if left == len(sizes) else left
        others = start + np.flatnonzero(label[start:] != label[i])
        differ = np.bitwise_count(maps[others] ^ maps[i]).sum(1, dtype=np.int64)
        own = words[ends[i] - sizes[i]:ends[i]]
        for j in others[differ <= apart * (sizes[others] + sizes[i]) + 1e-6]:
            if label[i] != label[j]:
                shared = len(np.intersect1d(own, words[ends[j] - sizes[j]:ends[j]]))
                if shared >= similarity * (sizes[i] + sizes[j] - shared):
                    found.append((label[i], label[j]))
                    label[label == label[j]] = label[i]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": names.take(pa.array(a)), "b": names.take(pa.array(b))})


def links_between(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(a, b): links so that no two similar texts of a group stay apart.

    ``groups`` has (g, t, root).  Similar texts have similar numbers of
    sequences, so a group is split by these into levels, and a large level at
    random into cells of bounded size.  Each cell is compared with itself, the
    others of its level and those of the next one, every pair of cells alone.
    """
    size = F.size("words")
    texts = stored(groups.join(sets.select("t", "words"), "t").select(
        "g", "t", "root", "words", F.floor(F.log(size) / math.log(1.01 / similarity)).alias("level")))
    levels = texts.groupBy("g", "level").agg(F.ceil(F.sum(size + TEXT_COST) / CELL_COST).alias("cells"))
    texts = texts.join(levels, ["g", "level"]).withColumn("cell", F.pmod(F.xxhash64("t"), "cells"))
    cells = stored(texts.groupBy("g", "level", "cell").agg(F.min("root").alias("first"), F.max("root").alias("last")))
    a, b = (cells.select("g", *[F.col(c).alias(f"{c}_{side}") for c in cells.columns[1:]]) for side in "ab")
    pairs = stored(a.join(b, "g").where(
        "(level_a = level_b AND cell_a <= cell_b OR level_a + 1 = level_b) AND least(first_a, first_b) < greatest(last_a, last_b)")
        .select("g", "level_a", "cell_a", "level_b", "cell_b", F.xxhash64("g", "level_a", "cell_a", "level_b", "cell_b").alias("pair")))
    sides = pairs.select("g", F.col("level_a").alias("level"), F.col("cell_a").alias("cell"), "pair", F.lit(0).alias("right")).union(
        pairs.where("level_a < level_b OR cell_a < cell_b").select("g", "level_b", "cell_b", "pair", F.lit(1)))
    return texts.join(sides, ["g", "level", "cell"]).select("pair", "right", "root", "words").groupBy("pair").applyInArrow(
        lambda table: links_of_cells(table, similarity), "a string, b string")


def similar_texts(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(node, component): digests of the texts that have a near duplicate.

    ``texts`` has (digest, text), where equal digests mean equal texts.  Bands
    are matched by a short hash of the digest; a clash of two such hashes only
    adds a comparison.  In each band every text is first compared with the
    first one by each of several orders, which joins most near duplicates.
    Those that are still in different components then meet the other texts of
    their family (``links_between``).
    """
    short = F.xxhash64("digest")
    bands = texts.select(short.alias("t"), F.explode(text_bands("text")).alias("band")).distinct()
    same = Window.partitionBy("band")
    # Most bands hold one text: one pass marks the others with all that later steps ask of a band.
    met = materialize(bands.select("band", "t", F.count("*").over(same).alias("size"), F.array_distinct(F.array(*[
        F.min(F.col("t").bitwiseXOR(F.lit(o))).over(same).bitwiseXOR(F.lit(o)) for o in ORDERS])).alias("leads")).where("size > 1"))
    pairs = materialize(met.select("t", F.explode("leads").alias("lead")).where("t <> lead")
                        .select(F.least("t", "lead").alias("t_a"), F.greatest("t", "lead").alias("t_b")).distinct())
    wanted = materialize(pairs.select(F.explode(F.array("t_a", "t_b")).alias("t")).distinct())
    sets = materialize(texts.withColumn("t", short).join(broadcast_small(wanted), "t", "left_semi")
                       .select("t", "digest", text_shingles("text").alias("words")).dropDuplicates(["digest"]))
    links = materialize(linked(pairs, sets, similarity))
    components = connected_components(links)

    # Leads have met every text of their band; only two others can still be strangers.
    crowded = met.where((F.col("size") - F.size("leads") > 1) & ~F.array_contains("leads", F.col("t")))
    roots = sets.select("t", "digest").join(components, F.col("digest") == F.col("node"), "left").select(
        "t", F.coalesce("component", "digest").alias("root"))
    members = materialize(crowded.select("band", "t").join(broadcast_small(materialize(roots)), "t"))
    further = stored(links_between(families(members), sets, similarity))
    if further.isEmpty():
        return components
    # These links join roots: whole components, or texts that had no link before.
    merged = connected_components(further)
    return relabelled(components, merged).union(merged.join(components, "node", "left_anti"))


def _grouped(docs: DataFrame, doc_id: str, text: str, similarity: float) -> DataFrame:
    """(row, group_id, group_size, kept, repeats, group_key) for every row of ``docs``."""
    marked = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"),
                         F.when(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.md5(text)).alias("digest"))
    texts = marked.where("digest IS NOT NULL")
    similar = broadcast_small(similar_texts(texts.select("digest", "text"), similarity))
    rows = materialize(texts.groupBy("digest", "id").count().join(similar, F.col("digest") == F.col("node"), "left")
                       .select("digest", "id", "count", F.coalesce("component", "digest").alias("group_key")))
    groups = materialize(rows.groupBy("group_key").agg(F.min("id").alias("group_id"), F.sum("count").alias("group_size"))
                         .where("group_size > 1"))
    first = F.when(F.col("id").eqNullSafe(F.col("group_id")), F.col("count")).otherwise(0)
    sizes = materialize(rows.join(broadcast_small(groups), "group_key").groupBy("group_key", "group_id", "group_size")
                        .agg(F.sum(first).alias("repeats")))
    members = materialize(rows.select("digest", "group_key").distinct().join(broadcast_small(sizes), "group_key"))
    own = F.col("group_key").isNull()
    return marked.join(broadcast_small(members), "digest", "left").select(
        "row", F.when(own, F.col("id")).otherwise(F.col("group_id")).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), (own | F.col("id").eqNullSafe(F.col("group_id"))).alias("kept"),
        F.coalesce("repeats", F.lit(1)).alias("repeats"), "group_key")


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          similarity: float = SIMILARITY) -> DataFrame:
    """Add ``group_id``, ``group_size``, ``kept`` and ``repeats`` to every row.

    A group holds the exact copies of its texts and every text that links of
    at least ``similarity`` reach; its id is the smallest ``doc_id`` in it.
    ``kept`` marks one row a group; where several rows share the smallest id,
    all of them have ``kept`` and ``repeats`` says how many they are.  A null
    or blank text has nothing to compare and stays alone, as does a text that
    nothing resembles; its ``group_id`` is its own ``doc_id``.  Columns of
    these four names in ``docs`` are replaced.
    """
    added = ["group_id", "group_size", "kept", "repeats"]
    return _grouped(docs, doc_id, text, similarity).select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near duplicates, with the columns of ``docs``.

    Columns of any name pass unchanged.  Only rows that share both group and
    id need a further shuffle.
    """
    kept = _grouped(docs, doc_id, text, SIMILARITY).where("kept")
    repeated = kept.where("repeats > 1").dropDuplicates(["group_key"])
    return kept.where("repeats = 1").unionByName(repeated).select("row.*")
