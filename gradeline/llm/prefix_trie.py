"""The tree of conversation beginnings, to find prompts worth caching once.

Conversations that start alike share nodes of one tree. They are grouped by
whole blocks of turns first: the digests of a conversation's blocks so far name
the node from which its next block hangs. Where all conversations that go on
from a node go on with the same block, they share every turn in it. Only where
siblings diverge is a block taken apart, to find the turn at which they part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeline.llm.common import joined_sha256
from gradeline.sources.tables import WorkTables

#: Ids are joined into texts in stretches of this many numbers, then hashed in order.
ID_STRETCH = 4096


def _none() -> Column:
    return F.lit(0).cast("long")


def _root() -> Column:
    """Name of the root."""
    return F.struct(_none().alias("a"), _none().alias("b"))


def _digest(*parts: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes."""
    return F.xxhash64(F.lit(0), *parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b")


def _node(steps: Column) -> Column:
    """Name of the node that ``steps`` lead to from the node ``before``."""
    a, b = _digest(F.col("above"), steps)
    return F.struct(F.col("before.a").bitwiseXOR(a).alias("a"), F.col("before.b").bitwiseXOR(b).alias("b"))


def _chars(steps: Column) -> Column:
    return F.aggregate(steps, _none(), lambda total, step: total + step["size"])


def _turn_blocks(turns: DataFrame, length: int) -> DataFrame:
    """Each conversation in blocks of ``length`` turns.

    ``steps`` holds two hashes and the length of each turn. ``before`` names the
    node that the block hangs from, with ``above`` turns and ``path_chars``
    characters on the way there; ``last`` marks a conversation's last block.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    steps = turns.where("conv_id is not null").select("conv_id", "turn", text("role"), text("text")).select(
        "conv_id", (F.row_number().over(in_order) - 1).alias("place"),
        F.struct(*_digest(F.col("role"), F.col("text")), F.length("text").cast("long").alias("size")).alias("step"))
    blocks = steps.groupBy("conv_id", (F.col("place") - F.col("place") % length).alias("above")).agg(
        F.array_sort(F.collect_list(F.struct("place", "step")))["step"].alias("steps"))
    so_far = Window.partitionBy("conv_id").orderBy("above")
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    a, b = (F.coalesce(F.bit_xor(part).over(earlier), F.lit(0)) for part in _digest(F.col("above"), F.col("steps")))
    return blocks.select(
        "conv_id", "above", "steps", F.struct(a.alias("a"), b.alias("b")).alias("before"),
        F.coalesce(F.sum(_chars(F.col("steps"))).over(earlier), _none()).alias("path_chars"),
        F.lead("above").over(so_far).isNull().alias("last"))


def _by_node(blocks: DataFrame, measures: dict[str, Callable[[str], Column]], tables: WorkTables) -> DataFrame:
    """``measures`` over the conversations that pass each node below the root.

    They are taken block by block. First blocks, which all hang from the root,
    and blocks with siblings are then taken apart turn by turn.
    """
    merged = [measure(name).alias(name) for name, measure in measures.items()]
    whole = tables.store(
        blocks.groupBy("before", "above", "path_chars", "steps").agg(*merged), "blocks-" + "-".join(measures))
    later = whole.where("above > 0")
    parting = later.groupBy("before").agg(F.count(F.lit(1)).alias("siblings")).where("siblings > 1")
    marked = later.join(parting, "before", "left").unionByName(
        whole.where("above = 0").withColumn("siblings", F.lit(None).cast("long")))
    first = lambda count: F.slice("steps", F.lit(1), count)
    nth = F.col("nth")
    nodes = marked.withColumn("nth", F.explode(F.sequence(F.lit(1), F.size("steps")))).select(
        _node(first(nth)).alias("node"),
        F.when(nth == 1, F.col("before")).otherwise(_node(first(nth - 1))).alias("parent"),
        (F.col("above") + nth).cast("long").alias("depth"),
        (F.col("path_chars") + _chars(first(nth - 1))).alias("path_chars"),
        ((F.col("above") == 0) | F.col("siblings").isNotNull()).alias("parts"), *measures)
    return nodes.where("not parts").drop("parts").unionByName(
        nodes.where("parts").groupBy("node", "parent", "depth", "path_chars").agg(*merged))


def _id_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node.

    Stretches of ids are joined first, so that a node with very many is no burden.
    """
    stretches = ends.groupBy("node", F.floor(F.col("conv_id") / ID_STRETCH).alias("stretch")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return joined_sha256(stretches, "node", "stretch", "ids", ",").withColumnRenamed("sha256", "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 4) -> DataFrame:
    """One row per distinct beginning of a conversation.

    ``turns`` needs ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``;
    other columns are ignored. A conversation's turns are ordered by ``turn``,
    null first, then by role and text. Null roles and texts are empty, and turns
    without a ``conv_id`` belong to no conversation. ``conversations`` may name
    further ``conv_id`` that have no turns. Repeated rows are repeated turns.

    A node at depth d stands for the first d turns of the conversations that
    start with them, its members; the root, at depth 0, has all conversations.
    Returns per node:

    * ``conv_id``: its smallest member, which with ``depth`` identifies the node;
    * ``parent_conv_id``: the parent's ``conv_id``, null for the root;
    * ``n_convs``, ``n_children`` and ``n_leaves``, the childless nodes below it
      or itself;
    * ``saved_tokens``: characters that need no second reading if this node and
      all below it are cached: each node's text times its members but one;
    * ``ends_sha256``: hash of the ids, ascending and comma-joined, of the
      conversations that end here.

    Without conversations there are no nodes. ``block_turns`` changes the work,
    not the result.
    """
    tables = WorkTables(turns.sparkSession, "prefix-trie")
    blocks = tables.store(_turn_blocks(turns, block_turns), "turns")
    ends = blocks.where("last").select(
        "conv_id", _node(F.col("steps")).alias("node"), (F.col("path_chars") + _chars(F.col("steps"))).alias("chars"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        ends = ids.distinct().join(ends, "conv_id", "full").select(
            "conv_id", F.coalesce("node", _root()).alias("node"), F.coalesce("chars", _none()).alias("chars"))
    ends = tables.store(ends, "ends")

    members = {"n_convs": F.sum, "conv_id": F.min}
    root = ends.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        _root().alias("node"), F.lit(None).cast("struct<a: long, b: long>").alias("parent"),
        _none().alias("depth"), _none().alias("path_chars"), *members)
    nodes = tables.store(
        _by_node(blocks.withColumn("n_convs", F.lit(1).cast("long")), members, tables).unionByName(root), "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = tables.store(
        nodes.join(children, "node", "left").fillna(0, "n_children")
        # A conversation is the smallest member of its nodes from some depth on.
        .withColumn("own_from", F.min("path_chars").over(Window.partitionBy("conv_id"))), "linked-nodes")

    # Down to its first own node, a conversation only repeats texts of smaller ones.
    owners = nodes.groupBy("conv_id").agg(
        F.min("own_from").alias("own_from"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    shares = tables.store(ends.join(owners, "conv_id", "left").select(
        "conv_id", F.coalesce("own_from", "chars").alias("repeated"), F.coalesce("leaf", _none()).alias("n_leaves")),
        "shares")
    below = {"repeated": F.sum, "n_leaves": F.sum}
    sums = _by_node(blocks.join(shares, "conv_id"), below, tables).select("node", *below).unionByName(
        shares.agg(*(measure(name).alias(name) for name, measure in below.items())).select(_root().alias("node"), *below))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, "node").join(_id_hashes(ends), "node", "left").join(parents, "parent", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                (F.col("repeated") - F.col("own_from") - (F.col("n_convs") - 1) * F.col("path_chars"))
                .alias("saved_tokens"),
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
