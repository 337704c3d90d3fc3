"""A manifest of a dataset: one digest that stands for every value of every record.

Records are the leaves of a Merkle tree.  Within each part of the dataset, runs of ``FAN`` nodes are
replaced by the digest of their digests until one is left, and the parts' digests are then joined
in the same way.  Whoever holds the root can check one record with the digests beside its path.

``BLOCK`` consecutive nodes form a block, which one task reduces to a single node.  Blocks of blocks
are reduced in the same way, so the number of rounds grows with the logarithm of the table.  On
the way down each block meets the nodes it needs from outside, and one task completes the proofs
of all its records and folds them to the root.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.llm.ordering import numbered
from duesight.llm.staging import Stage
from duesight.session import ship_package

FAN = 8
LEVELS = 4  # levels of the tree within a block
BLOCK = FAN**LEVELS


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record's values, each with its size in bytes, so that no two records read alike."""
    def sized(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[sized(v) for v in values]), 256)


def join_digests(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _height(total: int) -> int:
    """Levels above ``total`` nodes."""
    levels = 0
    while total > 1:
        total, levels = -(-total // FAN), levels + 1
    return levels


def _levels(nodes: pd.DataFrame) -> list[list[str]]:
    """The nodes of a block and of each level above them within the block."""
    levels = [nodes.sort_values("place")["node"].tolist()]
    for _ in range(min(LEVELS, _height(int(nodes["total"].iloc[0])))):
        levels.append([join_digests(levels[-1][i:i + FAN]) for i in range(0, len(levels[-1]), FAN)])
    return levels


_NODE = "part string, place long, total long, node string"


def _reduce_block(nodes: pd.DataFrame) -> pd.DataFrame:
    part, place, total = nodes.iloc[0][["part", "place", "total"]]
    return pd.DataFrame({"part": [part], "place": [place // BLOCK], "total": [-(-total // BLOCK)],
                         "node": _levels(nodes)[-1]})


def _reduced(stage: Stage, nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the blocks above them, round by round, until each part has one node."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("total")).first()[0] or 0) > 1:
        blocks = rounds[-1].select("part", "place", "total", "node").groupBy("part", F.expr(f"place div {BLOCK}"))
        rounds.append(stage.table(blocks.applyInPandas(_reduce_block, _NODE)))
    return rounds


_OUTER = "part string, place long, lefts array<string>, rights array<string>, subroot string"


def _paths(nodes: pd.DataFrame, outer: pd.DataFrame) -> tuple[pd.DataFrame, list[list[tuple[str, str]]]]:
    """The nodes in order, and for each the siblings to its left and right on every level up to the root."""
    nodes = nodes.sort_values("place")
    above = list(zip(outer["lefts"].iloc[0], outer["rights"].iloc[0])) if len(outer) else []
    levels = [[("".join(level[i - i % FAN:i]), "".join(level[i + 1:i - i % FAN + FAN])) for i in range(len(level))]
              for level in _levels(nodes)[:-1]]
    return nodes, [[level[i // FAN**up] for up, level in enumerate(levels)] + above for i in range(len(nodes))]


def _unfold_block(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """What each node of a block hands down to the block below it."""
    if not len(nodes):
        return pd.DataFrame({c.split()[0]: [] for c in _OUTER.split(", ")})
    nodes, paths = _paths(nodes, outer)
    return pd.DataFrame({"part": nodes["part"], "place": nodes["place"], "lefts": [[a for a, _ in p] for p in paths],
                         "rights": [[b for _, b in p] for p in paths],
                         "subroot": outer["subroot"].iloc[0] if len(outer) else None})


_PROVED = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def _prove_block(leaves: pd.DataFrame, outer: pd.DataFrame, root: str | None) -> pd.DataFrame:
    if not len(leaves):
        return pd.DataFrame({c.split()[0]: [] for c in ("id " + _PROVED).split(", ")})
    leaves, paths = _paths(leaves, outer)
    folded = []
    for node, path in zip(leaves["received"].fillna(leaves["node"]), paths):
        for left, right in path:
            node = join_digests([left, node, right])
        folded.append(node)
    return pd.DataFrame({
        "id": leaves["id"], "leaf": leaves["node"], "subroot": outer["subroot"].iloc[0], "root": root,
        "proof_sha256": [join_digests([a + b for a, b in p]) for p in paths],
        "folded_root": folded, "verified": [node == root for node in folded]})


def _blocks(nodes: DataFrame):
    return nodes.groupBy("part", F.expr(f"place div {BLOCK}").alias("block"))


def prove(records: DataFrame, part: str, order: str, digest: Column, received: Column | None = None) -> DataFrame:
    """Each record's place in the manifest, and whether the record as received belongs to it.

    ``digest`` is the digest of the record as listed and ``received`` that of the copy to check (by
    default the same).  Parts are ordered by name, null first, and records by ``order``, null first,
    then by digest.  Adds to ``order``: leaf, subroot (the part's digest), root, proof_sha256 (digest
    of the digests beside the record's path, from the leaf up), folded_root (what the received copy
    leads to) and verified (whether that is the root).  An empty table gives no rows, repeated
    records each have a leaf, and further columns are ignored.
    """
    stage = Stage(records.sparkSession)
    ship_package(records.sparkSession)
    received = digest if received is None else received
    name = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))  # null before ''
    leaves = stage.table(records.select(name.alias("part"), F.col(order).alias("id"), digest.alias("node"),
                                        F.nullif(received, digest).alias("received")))
    leaves = numbered(stage, leaves, ["part"], ["id", "node"]).withColumn("id", F.col("id").cast("string")).drop("least")
    leaves = stage.table(leaves)

    rounds = _reduced(stage, leaves)
    parts = rounds[-1].select(F.lit("").alias("part"), F.col("part").alias("name"), "node")
    parts = stage.table(numbered(stage, parts, ["part"], ["name"]))
    upper = _reduced(stage, parts)
    root = upper[-1].select("node").first()

    outer = records.sparkSession.createDataFrame([], _OUTER)
    for nodes in reversed(upper[:-1]):
        outer = stage.table(_blocks(nodes.select("part", "place", "total", "node")).cogroup(
            outer.groupBy("part", "place")).applyInPandas(_unfold_block, _OUTER))
    outer = parts.join(outer.select("place", "lefts", "rights"), "place", "left").select(
        F.col("name").alias("part"), F.lit(0).cast("long").alias("place"), F.coalesce("lefts", F.array()).alias("lefts"),
        F.coalesce("rights", F.array()).alias("rights"), F.col("node").alias("subroot"))
    for nodes in reversed(rounds[1:-1]):
        outer = stage.table(_blocks(nodes).cogroup(outer.groupBy("part", "place")).applyInPandas(_unfold_block, _OUTER))

    proved = _blocks(leaves).cogroup(outer.groupBy("part", "place")).applyInPandas(
        partial(_prove_block, root=root and root[0]), f"id string, {_PROVED}")
    return proved.withColumn("id", F.col("id").cast(records.schema[order].dataType)).withColumnRenamed("id", order)
