import random

import numpy as np
import xxhash

from duesight.llm.components import components
from duesight.llm.simhash import fingerprint, near_duplicates, spanning_links
from duesight.llm.staging import Stage


def groups_of(pairs, nodes):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_fingerprint_by_single_bits():
    words = "The quick Brown fox jumps over the lazy dog the quick brown fox jumps".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(b"The quick\tBrown fox  jumps over the lazy dog the quick brown fox jumps\n", 4) == want
    assert fingerprint(b"Two words", 4) == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(b" \n", 4) == 0


def test_spanning_links_keep_components():
    r = random.Random(5)
    points = {r.getrandbits(64) for _ in range(5)}
    for p in list(points):
        for _ in range(60):
            for b in r.sample(range(12), 2):
                p ^= 1 << b
            points.add(p)
    points = sorted(points)
    every = [(a, b) for i, a in enumerate(points) for b in points[:i] if (a ^ b).bit_count() <= 4]
    links = spanning_links(np.array(points, dtype=np.uint64), 4)
    assert groups_of(links, points) == groups_of(every, points) and len(links) < len(points)


def test_components_of_chains_and_hubs(spark):
    r = random.Random(2)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(r.randint(200, 260), r.randint(200, 260)) for _ in range(40)]
    found = components(Stage(spark), spark.createDataFrame(pairs, "a long, b long"))
    got = {r["node"]: r["root"] for r in found.collect()}
    want = groups_of(pairs, {n for p in pairs for n in p})
    assert got == {n: root for n, root in want.items() if n != root}


def test_groups_match_all_pairs(spark, odd_docs, odd_texts):
    r = random.Random(1)
    words = [r.choice("abcdefghij") * r.randint(1, 5) for _ in range(300)]
    copies = []
    for i in range(100, 140):
        copy = words[:]
        copy[r.randrange(300)] = "changed"
        copies.append((i, " ".join(copy)))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(copies, "doc_id long, text string"))
    rows = near_duplicates(docs, 4, 4).collect()
    texts = odd_texts + copies
    prints = {fingerprint((t or "").encode(), 4) for _, t in texts}
    root = groups_of([(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 4], prints)
    least = {}
    for i, t in texts:
        if i is not None:
            g = root[fingerprint((t or "").encode(), 4)]
            least[g] = min(i, least.get(g, i))
    want = sorted((str(i), least.get(root[fingerprint((t or "").encode(), 4)])) for i, t in texts)
    assert sorted((str(x["doc_id"]), x["component_id"]) for x in rows) == want
    assert near_duplicates(docs.limit(0), 4, 4).count() == 0
