"""Mixing of sources to target sizes by weighted sampling without replacement.

A document's key is an exponential random number divided by its quality
weight.  Taking a source's documents in the order of their keys until a budget
is used up is Efraimidis-Spirakis sampling.  A source whose target exceeds its
size first gives all of its documents as often as whole epochs fit; only the
rest is sampled.

Keys are never sorted as a whole: sizes are summed by range of keys, only the
range in which the budget ends is divided further, and only its last part is
sorted.  What comes out is one limit for each source, which the documents are
held against where they are; texts do not move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftscope.plans.frames import broadcast_small
from driftscope.session import materialize

MOST_EPOCHS = 3
RANGES = 128


def word_count(text: Column) -> Column:
    """Longest runs without ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def quality_weight(text: Column) -> Column:
    """From 1 for plain prose down to a quarter for text full of symbols."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.coalesce(F.greatest(F.lit(0.25), 1 - 10 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(0.25))


def sampling_key(weight: Column, *identity: Column) -> Column:
    """-ln(u) / weight, with u drawn from a hash: reruns give the same keys."""
    draw = F.shiftrightunsigned(F.xxhash64(*identity), 11)
    return -F.log((draw + 0.5) * F.lit(2.0 ** -53)) / weight


def cycle_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``: ``weights`` in turn to sources by code point, null last."""
    ordered = sizes.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex()
    return sizes.sparkSession.createDataFrame(
        ordered.map(lambda x: (*x[0], float(weights[x[1] % len(weights)]))),
        ", ".join(f"{n} {t}" for n, t in sizes.dtypes) + ", weight double")


def target_sizes(sources: DataFrame, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight).

    The targets share the total size by weight.  None exceeds ``most_epochs``
    times its source; the excess goes to the others by weight, again and again
    until none is above.
    """
    most = most_epochs * F.col("source_size")
    level = 0.0
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        capped = F.col("weight") * level > most
        left, weight = sources.agg(total - F.coalesce(F.sum(F.when(capped, most)), F.lit(0)),
                                   F.sum(F.when(~capped, F.col("weight")))).first()
        raised = float(left) / weight if weight else level
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * level))
        level = raised


def _crossing(rows: DataFrame, part: str) -> DataFrame:
    """The part of each source in which its budget ends, and the size before it."""
    before = F.sum("size").over(Window.partitionBy("source").orderBy(part)) - F.col("size")
    sums = rows.groupBy("source", "budget", part).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    return (sums.withColumn("before", before).where("before <= budget AND budget < before + size")
            .select("source", part, (F.col("budget") - F.col("before")).alias("budget"), "rows"))


def sampling_limits(keyed: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, last_taken, first_left): the keys around each source's limit.

    ``keyed`` has (source, size, key) and ``budgets`` (source, budget), where
    no budget reaches its source's size.  A document is taken if at least half
    of it fits, and equal keys are taken or left together.
    """
    place = RANGES * (1 - F.exp(-F.col("key")))
    rows = keyed.join(broadcast_small(budgets), keyed.source.eqNullSafe(budgets.source)).drop(budgets.source)
    rows = rows.withColumn("range", F.least(F.floor(place), F.lit(RANGES - 1)))
    ends = materialize(_crossing(rows, "range").withColumnsRenamed({"source": "s", "range": "r"}))
    rows = (rows.drop("budget").join(broadcast_small(ends), F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
            .withColumn("part", F.floor((place - F.col("range")) * F.ceil(F.sqrt("rows")))).drop("s", "r", "rows"))
    rows = materialize(rows)
    ends = materialize(_crossing(rows, "part").withColumnsRenamed({"source": "s", "part": "p"}))
    rows = rows.drop("budget").join(broadcast_small(ends), F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    rows = rows.groupBy("source", "budget", "key").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("key")) - F.col("size")
    fits = before + F.col("size") / 2 <= F.col("budget")
    return rows.withColumn("fits", fits).groupBy("source").agg(
        F.max(F.when(F.col("fits"), F.col("key"))).alias("last_taken"),
        F.min(F.when(~F.col("fits"), F.col("key"))).alias("first_left"))


def mix_sources(docs: DataFrame, weights: Sequence[float], doc_id: str = "doc_id", source: str = "source",
                text: str = "text", most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every row.

    ``copies`` says how often the mix takes the document; size is in words.  A
    null source is a source of its own.  Rows equal in id and text share one
    key, so they are taken or left together, and an empty text is never worth
    a place.  Columns of these names in ``docs`` are replaced.
    """
    row = F.struct(*docs.columns).alias("_row")
    sized = docs.select(row, F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"),
                        sampling_key(quality_weight(F.col(text)), F.col(doc_id), F.col(text)).alias("key"))
    keyed = materialize(sized.drop("_row"))
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(target_sizes(materialize(cycle_weights(sizes, weights)), most_epochs))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = targets.withColumn("epochs", epochs)
    budgets = materialize(targets.select("source", F.greatest(
        F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size")).alias("budget")))
    limits = sampling_limits(keyed, budgets).withColumnRenamed("source", "_l")
    plan = targets.join(limits, F.col("source").eqNullSafe(F.col("_l")), "left").drop("_l", "weight")
    plan = materialize(plan.withColumnRenamed("source", "_s"))
    taken = F.coalesce(F.col("key") <= F.col("last_taken"), F.col("key") < F.col("first_left"), F.lit(False))
    added = ["size", "source_size", "target", "copies"]
    return (sized.join(broadcast_small(plan), F.col("source").eqNullSafe(F.col("_s")))
            .withColumn("copies", F.when(F.col("size") == 0, 0).otherwise(F.col("epochs") + taken.cast("int")).cast("int"))
            .select(*[F.col("_row")[c].alias(c) for c in docs.columns if c not in added], *added))


def draw_mix(docs: DataFrame, weights: Sequence[float], **names: str) -> DataFrame:
    """The rows of the mix, each as often as it is taken, with the columns of ``docs``."""
    row = docs.select(F.struct(*docs.columns).alias("_row"), *[
        F.col(names.get(c, c)).alias(c) for c in ("doc_id", "source", "text")])
    mixed = mix_sources(row, weights)
    return mixed.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_row.*")
