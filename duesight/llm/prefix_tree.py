"""The tree of all beginnings that conversations share.

Every distinct sequence of first turns is a node, named by the smallest conversation that starts with
it and its number of turns.  The totals of each subtree come from parallel tree contraction.  Each
round rakes the leaves into their parents and compresses chains of single children, by taking out
nodes of which no two are neighbours.  What was taken out is put back in reverse order, when the
total of the child below it is known.  The number of rounds grows with the logarithm of the tree's
size, however deep it is.
"""

from __future__ import annotations

from hashlib import sha256
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.llm.ordering import SLICE, numbered, running_xor
from duesight.llm.staging import Stage
from duesight.session import ship_package

WORDS = r"[^\x20\x09-\x0D]+"
NODE = ["conv_id", "depth"]


def _prefixes(stage: Stage, turns: DataFrame, members: DataFrame) -> DataFrame:
    """(conv_id, depth, one, two, words, last) of every first ``depth`` turns; ``one`` and ``two`` tell sequences apart."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("one"),
        F.xxhash64(text, role, F.lit(1)).alias("two"), F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"))
    turns = numbered(stage, turns, ["conv_id"], ["turn", "one", "two"])
    turns = turns.withColumn("one", F.xxhash64("one", "place")).withColumn("two", F.xxhash64("place", "two"))
    turns = running_xor(turns, "conv_id", ["one", "two"])
    empty = members.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(
        turns.where("place = 0").select("conv_id", F.lit(False).alias("last")), "conv_id", "left")
    zero = F.lit(0).cast("long")
    return turns.select("conv_id", (F.col("place") + 1).alias("depth"), "one", "two", "words",
                        (F.col("place") + 1 == F.col("total")).alias("last")).union(
        empty.select("conv_id", zero, zero, zero, zero, F.coalesce("last", F.lit(True))))


def _contracted(stage: Stage, nodes: DataFrame) -> DataFrame:
    """(node, leaves, tokens) summed over the subtree of each of ``nodes`` (node, parent, waiting, leaves, tokens).

    ``waiting`` is the number of children whose totals are still to come.  ``up_leaves`` and
    ``up_tokens`` are what taken-out nodes above a node add on the way to its parent.
    """
    zero = F.lit(0).cast("long")
    state = stage.table(nodes.select("*", zero.alias("up_leaves"), zero.alias("up_tokens")))
    totals, taken = state.where("waiting = 0").select("node", "leaves", "tokens"), []
    while not state.where("waiting > 0").isEmpty():
        done, number = F.col("waiting") == 0, len(taken)
        children = state.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.sum(F.when(done, F.col("leaves") + F.col("up_leaves")).otherwise(0)).alias("new_leaves"),
            F.sum(F.when(done, F.col("tokens") + F.col("up_tokens")).otherwise(0)).alias("new_tokens"),
            F.count_if(~done).alias("left"), F.max(F.when(~done, F.col("node"))).alias("child"))
        raked = stage.table(state.where("waiting > 0").join(children, "node").select(
            "node", "parent", F.col("left").alias("waiting"), (F.col("leaves") + F.col("new_leaves")).alias("leaves"),
            (F.col("tokens") + F.col("new_tokens")).alias("tokens"), "up_leaves", "up_tokens", "child"))

        def rank(node: str) -> Column:
            return F.xxhash64(node, F.lit(number))

        # A node may go if it ranks above both its neighbours, so no two neighbours go together.
        goes = F.coalesce((F.col("waiting") == 1) & (rank("node") > rank("parent")) & (rank("node") > rank("child"))
                          & F.col("parent").isNotNull(), F.lit(False))
        gone = raked.where(goes).select(F.col("child").alias("node"), F.struct(
            "node", "parent", "leaves", "tokens", "up_leaves", "up_tokens").alias("over"))
        state = stage.table(raked.where(~goes).drop("child").join(gone, "node", "left").select(
            "node", F.coalesce("over.parent", "parent").alias("parent"), "waiting", "leaves", "tokens",
            *[(F.col(f"up_{c}") + F.coalesce(F.col(f"over.{c}") + F.col(f"over.up_{c}"), F.lit(0))).alias(f"up_{c}")
              for c in ("leaves", "tokens")],
            # The total of the node taken out is this and the total of the node that was below it.
            F.when(F.col("over").isNotNull(), F.struct(
                "over.node", *[(F.col(f"over.{c}") + F.col(f"up_{c}")).alias(c) for c in ("leaves", "tokens")])).alias("over")))
        stage.drop(raked)
        taken.append(state.where("over is not null").select("node", "over"))
        totals = totals.union(state.where("waiting = 0").select("node", "leaves", "tokens"))
        state = state.drop("over")
    for links in reversed(taken):
        totals = totals.union(stage.table(links.join(totals, "node").select(
            "over.node", *[(F.col(c) + F.col(f"over.{c}")).alias(c) for c in ("leaves", "tokens")])))
    return totals


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which come sorted and in pieces, without holding them together."""
    node = digest = None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"conv_id": node[0], "depth": node[1], "ends_sha256": digest.hexdigest()}])

    for batch in batches:
        for conv_id, depth, ids in zip(*[c.to_pylist() for c in batch.columns]):
            if (conv_id, depth) == node:
                digest.update(b",")
            else:
                if node:
                    yield row()
                node, digest = (conv_id, depth), sha256()
            digest.update(ids.encode())
    if node:
        yield row()


def _ends(prefixes: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) of the nodes at which conversations end."""
    piece = F.floor(F.col("conv_id") / SLICE)
    pieces = prefixes.where("last").groupBy(F.col("least").alias("node_id"), "depth", piece.alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    order = ["node_id", "depth", "piece"]
    return pieces.repartition("node_id", "depth").sortWithinPartitions(*order).select("node_id", "depth", "ids").mapInArrow(
        _digest_batches, "conv_id long, depth long, ends_sha256 string")


def prefix_tree(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``members`` lists all conv_id, also those without turns; by default those in ``turns``.  Turns are
    ordered by turn, null first; repeated turn numbers are put in an order that depends only on
    their role and text.  A null role or text is empty, rows without a conv_id are left out, and
    further columns are ignored.  No conversations give no rows; otherwise there is a root of depth 0.

    Columns: conv_id (smallest conversation that starts so), depth (turns), parent_conv_id, n_convs
    (conversations that start so), n_children, n_leaves (childless nodes in the subtree), saved_tokens
    (words of last texts that need no second pass, over the subtree) and ends_sha256 (digest of the
    conversations that end here).
    """
    stage = Stage(turns.sparkSession)
    ship_package(turns.sparkSession)
    prefixes = _prefixes(stage, turns, turns if members is None else members)
    prefixes = stage.table(numbered(stage, prefixes, ["depth", "one", "two"], ["conv_id"]))

    above = prefixes.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("least").alias("parent_conv_id"))
    nodes = prefixes.where("place = 0").select(*NODE, F.col("total").alias("n_convs"), "words").join(above, NODE, "left")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = stage.table(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))

    parent = F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    totals = _contracted(stage, nodes.select(
        F.struct(*NODE).alias("node"), F.when(F.col("depth") > 0, parent).alias("parent"), F.col("n_children").alias("waiting"),
        (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("tokens")))
    totals = totals.select("node.conv_id", "node.depth", F.col("leaves").alias("n_leaves"), F.col("tokens").alias("saved_tokens"))
    return nodes.join(totals, NODE).join(_ends(prefixes), NODE, "left").select(
        *NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
