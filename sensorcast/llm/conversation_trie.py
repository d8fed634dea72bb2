"""The prefix trie of conversations, with totals over every subtree.

Conversations that begin with the same turns share nodes.  Turns are reduced to
hashes first, so only rows of fixed size are sorted and joined, and a long
conversation is spread over as many tasks as its rows need.  Subtree totals
come from contracting the tree in rounds: each round takes off all leaves,
adding them to their parents, and then bridges every second node of each chain
of only children.  Going back through the rounds gives bridged nodes their totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.llm.common import stored, words
from sensorcast.operators.modelling import ship_package

NODE = "struct<x:bigint,y:bigint>"


def zero() -> Column:
    return F.lit(0).cast("bigint")


def turn_prefixes(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """``(conv_id, depth, node, parent, n_words)``: each turn with the hashes of the turns up to it and before it.

    A prefix's hash is the exclusive or of its turns' hashes, each taken with its place.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    coded = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).alias("conv_id"), F.col(turn).alias("turn"), F.xxhash64(F.lit(1), *said).alias("x"),
        F.xxhash64(F.lit(2), *said).alias("y"), F.size(words(F.col(text))).cast("bigint").alias("n_words"))
    order = [F.asc_nulls_first("turn"), F.asc("x"), F.asc("y")]
    ranged = coded.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id())
    rows = stored(ranged, "conversation-turns")
    # A conversation's rows may lie in several parts; each part continues the one before.
    inside = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n")).select(
        "conv_id", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    placed = rows.withColumn("depth", F.count("*").over(inside)).join(sizes, ["conv_id", "part"]).withColumn(
        "depth", F.col("depth") + F.col("earlier"))
    placed = placed.select("conv_id", "part", "turn", "x", "y", "n_words", "depth", F.xxhash64("x", "depth").alias("hx"),
                           F.xxhash64("y", "depth").alias("hy"))
    totals = placed.groupBy("conv_id", "part").agg(F.bit_xor("hx").alias("hx"), F.bit_xor("hy").alias("hy")).select(
        "conv_id", "part", *[F.coalesce(F.bit_xor(h).over(before), zero()).alias(f"{h}_before") for h in ("hx", "hy")])
    so_far = placed.withColumns({f"{h}_here": F.bit_xor(h).over(inside) for h in ("hx", "hy")}).join(totals, ["conv_id", "part"])
    x, y = (F.col(f"{h}_here").bitwiseXOR(F.col(f"{h}_before")) for h in ("hx", "hy"))
    return so_far.select("conv_id", "depth", F.struct(x.alias("x"), y.alias("y")).alias("node"),
                         F.struct(x.bitwiseXOR(F.col("hx")).alias("x"), y.bitwiseXOR(F.col("hy")).alias("y")).alias("parent"), "n_words")


def digest_of_members(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` from ``(node, conv_id)``: the hash of a node's ids in ascending order, joined by commas.

    Ids stream through the hash, so however many a node has, they are never held together.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            change = batch["x"].ne(batch["x"].shift()) | batch["y"].ne(batch["y"].shift())
            for _, own in batch.groupby(change.cumsum(), sort=False):
                node = int(own["x"].iloc[0]), int(own["y"].iloc[0])
                ids = ",".join(map(str, own["conv_id"])).encode()
                if node == current:
                    digest.update(b"," + ids)
                    continue
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(ids)
            yield pd.DataFrame(done, columns=["x", "y", "ends_sha256"])
        if current:
            yield pd.DataFrame([(*current, digest.hexdigest())], columns=["x", "y", "ends_sha256"])

    rows = ends.select("node.x", "node.y", "conv_id").repartition("x", "y").sortWithinPartitions("x", "y", "conv_id")
    return rows.mapInPandas(digests, "x bigint, y bigint, ends_sha256 string").select(F.struct("x", "y").alias("node"), "ends_sha256")


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``(node, *values)``: each value summed over the node and everything below it.

    ``tree`` holds ``(node, parent, depth, *values)``; the root's parent is null.
    A node on its way up carries ``up_<value>``: what the bridged nodes between it and its parent hold.
    """
    def plus(*names: str) -> Column:
        return sum((F.coalesce(F.col(n), F.lit(0)) for n in names[1:]), F.coalesce(F.col(names[0]), F.lit(0)))

    left = stored(tree.withColumns({f"up_{v}": zero() for v in values}), "contraction")
    levels = max(1, int(tree.agg(F.max("depth")).first()[0] or 0).bit_length())
    finished, bridged = [], []
    for turn in range(1 << 20):
        # Rake: a node without children is complete and goes into its parent.
        n_kids = left.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
        counted = left.join(n_kids, "node", "left")
        leaves = counted.where("kids IS NULL")
        gains = leaves.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("raked"), *[F.sum(plus(v, f"up_{v}")).alias(f"gain_{v}") for v in values])
        raked = stored(counted.join(gains, "node", "left").select(
            "node", "parent", "depth", *[plus(v, f"gain_{v}").alias(v) for v in values], *[f"up_{v}" for v in values],
            F.col("kids").isNull().alias("is_leaf"), (plus("kids") - plus("raked")).alias("kids")), "raked")
        finished.append(raked.where("is_leaf").select("node", *values))
        inner = raked.where("NOT is_leaf").drop("is_leaf")
        # Compress: an only child takes its parent's place.  Of two neighbours in a chain at most one goes: the upper
        # one where this round's bit of the depth is 0 above and 1 below.  Depths grow downwards, so every pair gets its turn.
        bit = f"shiftright({{}}.depth, {turn % levels}) & 1"
        gone = inner.alias("v").where("kids = 1 AND parent IS NOT NULL").join(
            inner.alias("c"), F.col("c.parent") == F.col("v.node")).where(
            f"{bit.format('v')} = 0 AND (c.kids <> 1 OR {bit.format('c')} = 1)").select(
            F.col("v.node").alias("gone"), F.col("v.parent").alias("above"), F.col("c.node").alias("node"),
            *[(F.col(f"v.{v}") + F.col(f"c.up_{v}")).alias(f"own_{v}") for v in values],
            *[(F.col(f"v.{v}") + F.col(f"v.up_{v}")).alias(f"pass_{v}") for v in values])
        # An only child keeps the row of the parent it replaces beside its own.
        rows = stored(inner.join(gone, "node", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), "depth", "gone", *values, *[f"own_{v}" for v in values],
            *[plus(f"up_{v}", f"pass_{v}").alias(f"up_{v}") for v in values]), "contraction")
        if rows.isEmpty():
            break
        replaced = rows.where("gone IS NOT NULL").select("node", "gone", *[f"own_{v}" for v in values])
        bridged.append(replaced)
        left = rows.join(replaced.select(F.col("gone").alias("node")), "node", "left_anti").drop("gone", *[f"own_{v}" for v in values])
    known = finished[0]
    for more in finished[1:]:
        known = known.unionByName(more)
    for gone in reversed(bridged):
        expanded = gone.join(known, "node").select(F.col("gone").alias("node"), *[(F.col(v) + F.col(f"own_{v}")).alias(v) for v in values])
        known = known.unionByName(stored(expanded, "expanded"))
    return known


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the
    number of turns, ``parent_conv_id`` the ``conv_id`` of the beginning one turn
    shorter, ``n_convs`` the conversations that begin so, ``n_children`` and
    ``n_leaves`` the continuations by one turn and the childless nodes below.
    ``saved_tokens`` counts the words that need not be processed again if the
    turns of this subtree are computed once for all conversations that share
    them.  ``ends_sha256`` identifies the conversations that end here.

    ``conversations`` may list ids that have no turns; they end at the root.
    Turns are taken in order, null first; equal places are ordered by a hash of
    role and text, and repeated rows are turns of their own.  Null roles and texts
    are empty.  Rows without a conversation id are left out.  Empty input gives
    an empty result.  Other columns are ignored.
    """
    ship_package(turns.sparkSession)
    prefixes = stored(turn_prefixes(turns, conv, turn, role, text), "conversation-prefixes")
    ids = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    root = F.struct(zero().alias("x"), zero().alias("y"))
    if conversations is not None:
        listed = conversations.where(F.col(conv).isNotNull()).select(F.col(conv).alias("conv_id")).distinct()
        ids = listed.join(ids, "conv_id", "full").select("conv_id", F.coalesce("node", root).alias("node"))
    ends = stored(ids, "conversation-ends")
    members = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"), F.first("depth").alias("depth"),
        F.count("*").alias("n_convs"), F.first("n_words").alias("n_words"))
    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        root.alias("node"), "conv_id", F.lit(None).cast(NODE).alias("parent"), zero().alias("depth"), "n_convs",
        zero().alias("n_words"))
    nodes = stored(members.unionByName(top), "conversation-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", zero()))
    totals = subtree_totals(counted.select(
        "node", "parent", "depth", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return counted.join(above, "parent", "left").join(totals, "node").join(digest_of_members(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
