import random

import numpy as np

from duesight.llm.decontaminate import SuffixAutomaton, decontaminate, find_overlaps


def test_automaton_matches_a_search_for_every_window():
    r = random.Random(3)
    for _ in range(1000):
        items = [(str(i), np.array([r.randint(1, 3) for _ in range(r.randint(0, 7))], dtype=np.uint64)) for i in range(r.randint(1, 4))]
        window, text = r.randint(1, 4), [r.randint(1, 4) for _ in range(15)]
        want = set()
        for item, words in items:
            size = min(window, len(words))
            for at in range(len(words) - size + 1 if size else 0):
                want |= {(b, b + size, item) for b in range(len(text) - size + 1) if text[b:b + size] == words[at:at + size].tolist()}
        found = SuffixAutomaton(items, window).find(np.array(text, dtype=np.uint64), np.zeros(15, dtype=int))
        assert {(a, b, item) for _, a, b, all_items in found for item in all_items} == want


def test_passages_are_cut_and_full_copies_dropped(spark, odd_docs):
    item = "the first ten words of this item are the ones that count here"
    items = spark.createDataFrame([("q1", item), ("q2", "Short one"), ("q3", None), (None, "x")], "item_id string, text string")
    docs = spark.createDataFrame([(1, f"Before, {item.upper()}! After it come other words, enough of them to keep, and so on and on."),
                                  (2, item), (3, "A short one too"), (4, "clean text")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in find_overlaps(docs, items, 10).collect()}
    assert [(rows[i]["n_hit"], rows[i]["item_ids"]) for i in (1, 2, 3, 4)] == [(13, ["q1"]), (13, ["q1"]), (2, ["q2"]), (0, [])]
    assert rows[1]["text"].startswith("Before, ! After it") and rows[3]["text"] == "A  too"
    kept = decontaminate(docs, items, 10, 0.5)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4] and kept.columns == docs.columns
    assert find_overlaps(odd_docs, items, 10).where("n_hit > 0").count() == 0
    assert find_overlaps(odd_docs, items.limit(0), 10).count() == odd_docs.count() and find_overlaps(docs.limit(0), items, 10).count() == 0


def test_items_without_an_id_are_cut_too(spark):
    items = spark.createDataFrame([(None, "secret question"), ("q", "other question")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "A secret question here"), (2, "An other question, a secret question")], "doc_id long, text string")
    got = [(r["text"], r["n_hit"], r["item_ids"]) for r in find_overlaps(docs, items, 10).orderBy("doc_id").collect()]
    assert got == [("A  here", 2, []), ("An , a ", 4, ["q"])]
