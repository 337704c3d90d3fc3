import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from duesight.llm import manifest


def joined(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def tree(nodes):
    """All levels of the tree above ``nodes``."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([joined(levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, at):
    for level in levels[:-1]:
        start = at - at % 8
        yield level[start:at], level[at + 1:start + 8]
        at //= 8


def expected(rows):
    """(id, leaf) -> (subroot, root, proof) by building the whole tree in memory."""
    parts = {}
    for lang, i, leaf in rows:
        parts.setdefault(lang, []).append((i is not None, i or 0, leaf, i))
    names = sorted(parts, key=lambda n: (n is not None, (n or "").encode()))
    trees = [tree([leaf for _, _, leaf, _ in sorted(parts[n])]) for n in names]
    upper = tree([t[-1][0] for t in trees])
    out = []
    for k, name in enumerate(names):
        for at, (_, _, leaf, i) in enumerate(sorted(parts[name])):
            path = [*siblings(trees[k], at), *siblings(upper, k)]
            out.append((i, leaf, trees[k][-1][0], upper[-1][0], joined([x for a, b in path for x in a + b])))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1}, {"en": 5000, "de": 4096, "": 65, None: 8},
                                   {f"part{i}": 2 for i in range(70)}])
def test_equals_a_tree_built_in_memory(spark, sizes):
    rows = [(lang, i) for lang, n in sizes.items() for i in random.Random(n).sample(range(10**6), n)]
    rows += rows[:1] + [(rows[0][0], None)]  # a repeated record, and one without an id
    docs = spark.createDataFrame(rows, "lang string, doc_id long").withColumn("place", F.lit("mine"))
    leaf = manifest.record_digest(F.col("doc_id"), F.col("lang"))
    broken = F.when(F.col("doc_id") % 3 == 0, F.lit("0" * 64)).otherwise(leaf)
    got = manifest.prove(docs, "lang", "doc_id", leaf, broken).collect()
    leaves = [(r["lang"], r["doc_id"], r["leaf"]) for r in docs.select("*", leaf.alias("leaf")).collect()]
    assert sorted([tuple(r)[:5] for r in got], key=str) == expected(leaves)
    for r in got:
        assert r["verified"] == (r["folded_root"] == r["root"]) == (r["doc_id"] is None or r["doc_id"] % 3 != 0)


def test_record_digest(spark):
    row = spark.createDataFrame([(12, None, "né")], "a int, b string, c string")
    got = row.select(manifest.record_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert got == sha256("2:12-3:né".encode()).hexdigest()


def test_an_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, doc_id long")
    got = manifest.prove(docs, "lang", "doc_id", manifest.record_digest(F.col("doc_id")))
    assert got.columns[0] == "doc_id" and got.count() == 0
