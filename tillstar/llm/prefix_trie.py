"""The trie of conversation beginnings: which turns many conversations share, and what sharing them saves.

A node stands for a sequence of first turns.  Sums over subtrees come from an
Euler tour: every node has an arc on which the tour enters it and one on which
it leaves; the arcs form a list through the whole trie.  The sums along that
list, taken where the tour leaves a node and where it entered, differ by the
node's subtree.  No step needs the trie, a node's children or its conversations
in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.list_ranking import sums_before
from tillstar.llm.storage import saved
from tillstar.operators.keys import global_positions

_ID_BITS = 12  # ids that agree above these bits are joined to one text before they are hashed


def _halves(digest: Column) -> list[Column]:
    """Two 60-bit numbers from an MD5 digest."""
    return [F.conv(F.substring(digest, at, 15), 16, 10).cast("bigint") for at in (1, 16)]


def beginnings(turns: DataFrame) -> DataFrame:
    """One row for each conversation and number of first turns (``depth``).

    ``k1`` and ``k2`` name the sequence, ``p1`` and ``p2`` the one without its
    last turn, 0 and 0 the empty one.  ``words`` counts those of the last turn,
    and ``ends`` tells whether the conversation has no more.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn",
        F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("said"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"),
    )
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.asc_nulls_first("turn"), "said")
    numbered = turns.select("conv_id", "turn", "said", "words", F.row_number().over(order).alias("depth"), F.count(F.lit(1)).over(whole).alias("n_turns"))
    placed = F.md5(F.concat("said", F.col("depth").cast("string")))
    g1, g2 = _halves(placed)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = numbered.withColumns({"g1": g1, "g2": g2}).withColumns({"k1": F.bit_xor("g1").over(so_far), "k2": F.bit_xor("g2").over(so_far)})
    return keyed.select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "k1", "k2",
        F.col("k1").bitwiseXOR(F.col("g1")).alias("p1"), F.col("k2").bitwiseXOR(F.col("g2")).alias("p2"),
        "words", (F.col("depth") == F.col("n_turns")).alias("ends"),
    )


def _hashed_ids(ended: DataFrame) -> DataFrame:
    """(k1, k2, ends_sha256): SHA-256 of each node's ascending ids, joined by commas, read as a stream."""
    chunk = F.shiftright("conv_id", _ID_BITS).alias("chunk")
    joined = ended.groupBy("k1", "k2", chunk).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["k1", "k2", "ends_sha256"]
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("k1", "k2", "ids")), strict=True):
                if key != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=names)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], names=names)

    ordered = joined.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "chunk")
    return ordered.select("k1", "k2", "ids").mapInArrow(run, "k1 bigint, k2 bigint, ends_sha256 string")


def _tour(tree: DataFrame) -> DataFrame:
    """The Euler tour's arcs: 2n enters node n, 2n + 1 leaves it, 0 ends the tour.

    Siblings have consecutive numbers.  What a subtree sums up lies on the arcs that enter.
    """
    enter = tree.select(
        (2 * F.col("n")).alias("id"), F.coalesce(2 * F.col("first"), 2 * F.col("n") + 1).alias("next"),
        F.col("first").isNull().cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    last = tree.where("last IS NOT NULL").select(F.col("last").alias("n"), F.col("n").alias("parent"))
    after = F.when(F.col("depth") == 0, 0).otherwise(F.coalesce(2 * F.col("parent") + 1, 2 * F.col("n") + 2))
    leave = tree.select("n", "depth").join(last, "n", "left").select((2 * F.col("n") + 1).alias("id"), after.alias("next"), F.lit(0), F.lit(0))
    return enter.union(leave)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns (role and text) of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may name further ``conv_id``s that have no turns.  Returns per node:
    ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``; ``n_convs``;
    ``n_children``; ``n_leaves``, the childless nodes of its subtree;
    ``saved_tokens``, the words that the subtree's nodes spare by being kept
    once; and ``ends_sha256``, a digest of the conversations that end there.

    Turns are ordered by ``turn``, NULL first, and equal numbers by a digest of
    what was said, so repeated rows are repeated turns.  A NULL role or text is
    empty.  Turns without a ``conv_id`` are left out.  No conversations give no rows.
    """
    begun = saved(beginnings(turns))
    ids = begun.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = saved(conversations.select("conv_id").where("conv_id IS NOT NULL").union(ids).distinct())
    nodes = begun.groupBy("k1", "k2").agg(
        *(F.min(c).alias(c) for c in ("depth", "p1", "p2", "conv_id")), F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words")
    )
    nothing = F.lit(None).cast("bigint")
    zero = F.lit(0).cast("bigint")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        zero.alias("k1"), zero.alias("k2"), zero.alias("depth"), nothing.alias("p1"), nothing.alias("p2"), "conv_id", "n_convs", zero.alias("words")
    )
    numbered = global_positions(nodes.unionByName(root), [F.asc_nulls_first("p1"), "p2", "conv_id"], "n")
    children = numbered.where("depth > 0").groupBy("p1", "p2").agg(F.min("n").alias("first"), F.max("n").alias("last"), F.count(F.lit(1)).alias("n_children"))
    tree = saved(numbered.join(children.select(F.col("p1").alias("k1"), F.col("p2").alias("k2"), "first", "last", "n_children"), ["k1", "k2"], "left"))

    sign = F.when(F.col("id") % 2 == 1, 1).otherwise(-1)
    subtrees = sums_before(_tour(tree), ["n_leaves", "saved_tokens"]).groupBy(F.shiftright("id", 1).alias("n")).agg(
        *(F.sum(sign * F.col(c)).alias(c) for c in ("n_leaves", "saved_tokens"))
    )
    turnless = ids.join(begun.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    ended = begun.where("ends").select("k1", "k2", "conv_id").union(turnless.select(zero, zero, "conv_id"))
    parents = tree.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return (
        tree.join(subtrees, "n").join(_hashed_ids(ended), ["k1", "k2"], "left").join(parents, ["p1", "p2"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
