"""Near-duplicate embeddings by a neighbour graph.

Vectors are dealt to overlapping cells around sampled centres.  In each cell
every vector is tied to a few neighbours in different directions (robust
pruning), and its lists from all its cells are united.  A search starts from
the cell's medoid and from the searched vector's own place in the graph, goes
greedily towards the vector, and widens to all within the asked similarity.  Links found this way tie vectors to
components; inside those, links are verified and counted exactly, in blocks.
A sample of vectors is compared with all others to audit the recall, and the
search is repeated with more overlap if it falls short.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from driftscope.llm.components import connected_components
from driftscope.session import materialize

SIMILARITY = 0.95
#: Vectors for each sampled centre, and cells that each vector is dealt to.
CELL, OVERLAPS = 1024, (3, 6, 12)
CANDIDATES, DEGREE, SLACK = 48, 16, 1.2
#: Places of the search's shortlist, and vectors that search or are compared together.
BEAM, TOGETHER, BLOCK = 12, 256, 2048
AUDITED, LEAST_RECALL = 256, 0.9
#: Centres are broadcast; this bounds their numbers to 1 GB.
MOST_CENTRE_VALUES = 1 << 27


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column as unit vectors in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty((0, 1))
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pruned_neighbours(x: np.ndarray) -> list[np.ndarray]:
    """For each row its nearest others, less those that a nearer one stands for."""
    out: list[np.ndarray] = []
    width = min(CANDIDATES, len(x) - 1)
    for first in range(0, len(x), TOGETHER):
        block = x[first:first + TOGETHER]
        near = block @ x.T
        near[np.arange(len(block)), np.arange(first, first + len(block))] = -2
        chosen = np.argpartition(near, -width, axis=1)[:, -width:] if width else np.empty((len(block), 0), int)
        similar = np.take_along_axis(near, chosen, 1)
        order = np.argsort(-similar, axis=1)
        chosen, apart = np.take_along_axis(chosen, order, 1), 1 - np.take_along_axis(similar, order, 1)
        between = 1 - np.einsum("bik,bjk->bij", x[chosen], x[chosen])
        left, kept = np.ones(chosen.shape, bool), np.zeros(chosen.shape, bool)
        for i in range(width):
            kept[:, i] = left[:, i] & (kept.sum(1) < DEGREE)
            left &= ~(kept[:, i, None] & (SLACK * between[:, i] <= apart))
        out += [c[k] for c, k in zip(chosen, kept)]
    return out


def search(x: np.ndarray, neighbours: np.ndarray, medoid: int, queries: np.ndarray, similarity: float) -> np.ndarray:
    """(query, found) rows: what the graph reaches within ``similarity``.

    ``neighbours`` has one row for each vector, filled up with -1.
    """
    wanted, rows = x[queries], np.arange(len(queries))
    near = np.full((len(queries), len(x) + 1), -2.0)
    open_ = np.zeros(near.shape, bool)
    near[:, medoid], open_[:, medoid] = wanted @ x[medoid], True
    near[rows, queries], open_[rows, queries] = 1, True
    while True:
        ahead = np.where(open_, near, -3)
        width = min(BEAM, ahead.shape[1])
        best = np.argpartition(ahead, -width, axis=1)[:, -width:]
        worst = -np.partition(-near, width - 1, axis=1)[:, width - 1:width]
        value = np.take_along_axis(ahead, best, 1)
        go = (value > -3) & ((value >= worst) | (value >= similarity))
        busy = np.flatnonzero(go.any(1))
        if not len(busy):
            break
        best, go = np.where(go, best, len(x))[busy], go[busy]
        open_[busy[:, None], best] = False
        reached = neighbours[best].reshape(len(busy), -1)
        reached = np.where(near[busy[:, None], reached] > -2, len(x), reached)
        at, which = np.nonzero((reached >= 0) & (reached < len(x)))
        row, node = busy[at], reached[at, which]
        near[row, node] = np.einsum("ij,ij->i", wanted[row], x[node])
        open_[row, node] = True
        near[:, -1], open_[:, -1] = -2, False
    at, found = np.nonzero(near[:, :-1] >= similarity)
    return np.stack([queries[at], found], 1)


def smallest_reached(links: np.ndarray, size: int) -> np.ndarray:
    """The smallest place that links reach from each of ``size`` places."""
    label = np.arange(size)
    while True:
        new = label.copy()
        np.minimum.at(new, links[:, 0], label[links[:, 1]])
        np.minimum.at(new, links[:, 1], label[links[:, 0]])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def tie_cell(cell: pa.Table) -> pa.Table:
    ids = cell["node"].to_numpy()
    found = pruned_neighbours(matrix(cell["vector"]))
    return pa.table({"node": ids, "near": pa.array([ids[f] for f in found], pa.list_(pa.int64()))})


def search_cell(cell: pa.Table, similarity: float) -> pa.Table:
    cell = cell.sort_by("node")
    ids, x = cell["node"].to_numpy(), matrix(cell["vector"])
    lists = cell["near"].combine_chunks()
    owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    near = lists.flatten().to_numpy()
    place = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
    owner, place = owner[ids[place] == near], place[ids[place] == near]
    counts = np.bincount(owner, minlength=len(ids))
    neighbours = np.full((len(ids) + 1, max(1, counts.max())), -1)
    neighbours[owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)] = place
    medoid = int(np.argmax(x @ x.mean(0)))
    home = np.flatnonzero(cell["home"].to_numpy())
    links = [search(x, neighbours, medoid, home[i:i + TOGETHER], similarity) for i in range(0, len(home), TOGETHER)]
    root = smallest_reached(np.concatenate([*links, np.empty((0, 2), int)]), len(ids))
    tied = root != np.arange(len(ids))
    return pa.table({"a": ids[tied], "b": ids[root[tied]]})


def count_block(pair: pa.Table, similarity: float) -> pa.Table:
    """Links between the two blocks of a component (or inside one block)."""
    x, side, copies, ids = matrix(pair["vector"]), pair["side"].to_numpy(), pair["copies"].to_numpy(), pair["node"].to_numpy()
    first, second = np.flatnonzero(side == pair["i"][0].as_py()), np.flatnonzero(side == pair["j"][0].as_py())
    linked = np.zeros(len(ids), np.int64)
    for at in range(0, len(first), TOGETHER):
        some = first[at:at + TOGETHER]
        hit = x[some] @ x[second].T >= similarity
        hit &= some[:, None] != second
        linked[some] += hit @ copies[second]
        if pair["i"][0] != pair["j"][0]:
            linked[second] += copies[some] @ hit
    return pa.table({"node": ids, "linked": linked})


def tied_components(nodes: DataFrame, overlap: int, similarity: float) -> DataFrame:
    """(node, component) of the vectors that the graph search links."""
    spark, count = nodes.sparkSession, nodes.count()
    centres = nodes.orderBy(F.xxhash64("node")).limit(ceil(count / CELL)).select("vector").toArrow()["vector"]
    centres = matrix(centres)
    if centres.size > MOST_CENTRE_VALUES:
        raise ValueError("too many centres to broadcast: raise CELL")
    shared = spark.sparkContext.broadcast(centres)

    @F.arrow_udf(ArrayType(IntegerType()))
    def cells(vectors: pa.Array) -> pa.Array:
        x, width = matrix(vectors), min(overlap, len(shared.value))
        out = [np.empty((0, width), np.int32)]
        for i in range(0, len(x), TOGETHER):
            out.append(np.argsort(-(x[i:i + TOGETHER] @ shared.value.T), axis=1, kind="stable")[:, :width].astype(np.int32))
        return pa.array(list(np.concatenate(out)), pa.list_(pa.int32()))

    dealt = materialize(nodes.select("node", "vector", F.posexplode(cells("vector")).alias("rank", "cell")))
    ties = dealt.select("cell", "node", "vector").groupBy("cell").applyInArrow(tie_cell, "node bigint, near array<bigint>")
    ties = materialize(ties.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))
    links = (dealt.join(ties, "node").select("cell", "node", "vector", "near", (F.col("rank") == 0).alias("home"))
             .groupBy("cell").applyInArrow(lambda t: search_cell(t, similarity), "a bigint, b bigint"))
    return connected_components(links)


def count_links(nodes: DataFrame, components: DataFrame, similarity: float) -> DataFrame:
    """(node, component, linked): how many vectors of its component each links to.

    Large components are compared block by block; no pair is written out.
    """
    members = materialize(nodes.join(components, "node"))
    blocks = materialize(members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = (members.join(blocks, "component").withColumn("side", side)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side", "node",
                     "vector", "copies"))
    linked = pairs.groupBy("component", "i", "j").applyInArrow(lambda t: count_block(t, similarity), "node bigint, linked bigint")
    return components.join(linked.groupBy("node").agg(F.sum("linked").alias("linked")), "node")


def audit_recall(nodes: DataFrame, counted: DataFrame, similarity: float) -> float:
    """Share of all links of AUDITED vectors that were found."""
    sample = nodes.orderBy(F.md5(F.col("node").cast("string"))).limit(AUDITED).select("node", "vector", "copies")
    asked = sample.toArrow()
    if not len(asked):
        return 1.0
    shared = nodes.sparkSession.sparkContext.broadcast(matrix(asked["vector"]))

    @F.arrow_udf(DoubleType())
    def links(vectors: pa.Array, copies: pa.Array) -> pa.Array:
        return pa.array((matrix(vectors) @ shared.value.T >= similarity).sum(1) * copies.to_numpy().astype(float))

    true = nodes.select(F.sum(links("vector", "copies"))).first()[0] - sum(asked["copies"].to_pylist())
    found = sample.join(counted, "node").agg(F.sum("linked")).first()[0] or 0
    return found / true if true else 1.0


def searched_links(nodes: DataFrame, similarity: float) -> DataFrame:
    """(node, component, linked) of vectors of one length, with the smallest overlap that finds enough links."""
    for overlap in OVERLAPS:
        counted = materialize(count_links(nodes, tied_components(nodes, overlap, similarity), similarity))
        if audit_recall(nodes, counted, similarity) >= LEAST_RECALL:
            return counted.select("node", "component", "linked")
    raise RuntimeError("the graph finds too few links; raise CELL or OVERLAPS")


def link_embeddings(vectors: DataFrame, similarity: float = SIMILARITY, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    ``n_links`` counts the other rows within ``similarity``, ``component_id``
    is the smallest id that links reach, and ``kept`` marks the row with that
    id.  Links with nothing: a vector that is null, empty, zero or holds null
    or non-finite values, and one without an id.  Vectors of different lengths
    do not link.  Equal vectors are compared once.
    """
    value = F.col(embedding).cast("array<double>")
    sound = (F.size(value) > 0) & F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(
        value, lambda v: v != 0) & F.col(vec_id).isNotNull()
    rows = materialize(vectors.select(F.col(vec_id).alias("vec_id"), F.when(sound, value).alias("vector"))
                       .withColumn("key", F.md5(F.array_join("vector", ","))))
    nodes = rows.where("key IS NOT NULL").groupBy("key").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"),
                                                             F.any_value("vector").alias("vector"))
    nodes = materialize(nodes)
    # Rows that share an id but not the vector need names of their own.
    nodes = materialize(nodes.select("key", F.col("node").alias("least"), "copies", "vector", F.size("vector").alias("length"),
                                     F.monotonically_increasing_id().alias("node")))
    # Each length stands for one embedding model, so there are few.
    lengths = nodes.groupBy("length").count().where("count > 1").orderBy("length").collect()
    counted = vectors.sparkSession.createDataFrame([], "node bigint, component bigint, linked bigint")
    for row in lengths:
        counted = counted.unionByName(searched_links(nodes.where(F.col("length") == row["length"]), similarity))
    groups = nodes.select("key", "node", "least", "copies").join(counted, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    groups = materialize(groups)
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = materialize(groups.join(least, "component").select(
        "key", "component_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("links")))
    return rows.join(named, "key", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id"))).alias("kept"))
