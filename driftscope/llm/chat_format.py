r"""Chat conversations as prefix trees.

Conversations that begin with the same turns share them: a turn is one node
however many conversations pass through it.  Nodes are laid out depth-first in
one stream of formatted text.  Each carries the place where it stands in the
stream, its position in the conversation, and the end of its subtree: what
stands at place p may attend to a node exactly if ``start <= p < subtree_end``,
so one interval a node stands for the whole ancestor mask.

A turn is written as <|im_start|>ROLE, a line end, TEXT, <|im_end|>, a line
end.  Inside roles and texts "<|" becomes "<\|" and every backslash is
doubled, so no text can open or close a turn, and reading undoes it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftscope.session import materialize

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
#: Characters of a node's name.
NAME = 32


class Trees(NamedTuple):
    """Formatted conversations.

    ``nodes``: node, formatted, length, start, subtree_end, position, and
    loss_start with loss_length, the part of ``formatted`` that is learned
    (length 0 for roles other than the assistant's).
    ``steps``: path, step, node, in conversation order.
    ``conversations``: conv_id, path.
    """

    nodes: DataFrame
    steps: DataFrame
    conversations: DataFrame


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def format_trees(turns: DataFrame) -> Trees:
    """Merge and lay out all conversations of ``turns``.

    ``turns`` has (conv_id, turn, role, text).  Turns go by number, and rows
    that share one by role and text; each row is a turn, repeated rows too.
    Null roles and texts count as empty, and rows without a conv_id form one
    conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    # Counted by rows: repeated rows tie, and without this they would all see the same sums.
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = said.withColumn("step", F.row_number().over(order))
    # A node is named by everything said up to it, so equal names mean equal beginnings.
    name = [F.lpad(F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "step", "role", "text")).over(so_far)), NAME // 2, "0")
            for seed in (1, 2)]
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n"))
    said = said.withColumns({"node": F.concat(*name), "head": F.concat(F.lit(OPEN), role, F.lit("\n")),
                             "body": escape(F.col("text"))})
    said = said.withColumn("length", (F.length("head") + F.length("body") + len(CLOSE)).cast("bigint"))
    said = materialize(said.select(
        "conv_id", "step", "node", "length", (F.sum("length").over(so_far) - F.col("length")).alias("position"),
        F.concat("head", "body", F.lit(CLOSE)).alias("formatted"), F.length("head").alias("loss_start"),
        F.when(F.col("role") == LEARNED_ROLE, F.length("body")).otherwise(0).alias("loss_length")))

    routes = materialize(said.groupBy("conv_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(
        F.struct("step", "node"))), lambda x: x["node"]), "").alias("route")))
    # Sorted by route, conversations that share a beginning are neighbours.
    paths = materialize(routes.select("route").distinct().orderBy("route")
                        .withColumn("path", F.monotonically_increasing_id()))
    steps = materialize(paths.select("path", F.posexplode(F.transform(
        F.sequence(F.lit(0), (F.length("route") / NAME - 1).cast("int")),
        lambda i: F.substring("route", i * NAME + 1, F.lit(NAME)))).alias("step", "node")))
    spans = steps.groupBy("node").agg(F.min("path").alias("first"), F.max("path").alias("last"), F.min("step").alias("step"))

    nodes = said.drop("conv_id", "step").dropDuplicates(["node"]).join(spans, "node")
    laid = materialize(nodes.orderBy("first", "step").withColumns(
        {"place": F.monotonically_increasing_id(), "part": F.spark_partition_id()}))
    parts = laid.groupBy("part").agg(F.sum("length").alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    inside = F.sum("length").over(Window.partitionBy("part").orderBy("place")) - F.col("length")
    laid = materialize(laid.withColumn("inside", inside).join(F.broadcast(before), "part")
                       .withColumn("start", F.col("before") + F.col("inside")).drop("part", "place", "before", "inside"))
    # The last conversation through a node ends where the node's subtree ends.
    ends = laid.groupBy(F.col("first").alias("last")).agg(F.max(F.col("start") + F.col("length")).alias("subtree_end"))
    nodes = materialize(laid.join(ends, "last").select("node", "formatted", "length", "start", "subtree_end", "position",
                                                       "loss_start", "loss_length"))
    return Trees(nodes, steps, routes.join(paths, "route").select("conv_id", "path"))


def read_turn(formatted: Column) -> tuple[Column, Column]:
    """Role and text of one formatted turn."""
    inner = F.substring(formatted, F.lit(len(OPEN) + 1), F.length(formatted) - len(OPEN) - len(CLOSE))
    role = F.substring_index(inner, "\n", 1)
    text = F.substring(inner, F.length(role) + 2, F.length(inner))
    return unescape(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n")), unescape(text)


def read_conversations(trees: Trees) -> DataFrame:
    """One row for each conversation, read back from its formatted nodes.

    conv_id, turns (array of role and text), learned (what stands under the
    loss mask, in order, unescaped) and formatted_chars.
    """
    role, text = read_turn(F.col("formatted"))
    learned = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    nodes = materialize(trees.nodes.select("node", "length", role.alias("role"), text.alias("text"), learned.alias("learned")))
    told = trees.steps.join(nodes, "node").groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("step", "role", "text", "learned"))).alias("all"), F.sum("length").alias("formatted_chars"))
    told = told.select("path", "formatted_chars", F.transform("all", lambda x: F.struct(x["role"], x["text"])).alias("turns"),
                       F.array_join(F.transform("all", lambda x: x["learned"]), "").alias("learned"))
    return trees.conversations.join(told, "path").drop("path")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe each by what can be read back.

    conv_id, n_turns, turns_sha256 (role, line end, text, line end for each
    turn), loss_chars and loss_sha256 (the learned text), formatted_chars.
    """
    read = read_conversations(format_trees(turns))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars")
