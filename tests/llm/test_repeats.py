import random

import pytest

from duesight.llm.repeats import cut_repeats

from .conftest import lower_words


def test_cut_words_stand_elsewhere_and_no_window_stays_twice(spark, odd_docs):
    r = random.Random(9)

    def text(n):
        return [f"w{r.randint(0, 5000)}" for _ in range(n)]

    passages = [text(n) for n in (50, 51, 70, 300, 49, 40)]
    docs = []
    for i in range(60):
        words = text(r.randint(0, 200))
        for passage in r.sample(passages, 2):
            at = r.randint(0, len(words))
            words[at:at] = passage
        docs.append((i, " ".join(words)))
    docs += [(100, docs[0][1]), (101, " ".join(passages[3] + passages[3])), (102, None)]
    frame = spark.createDataFrame([(*d, "mine") for d in docs], "doc_id long, text string, repeats string")
    rows = {x["doc_id"]: x for x in cut_repeats(frame, 50).collect()}
    places = {}
    for i, t in docs:
        words = lower_words(t)
        assert rows[i]["n_words"] == len(words)
        for at in range(len(words) - 49):
            places.setdefault(tuple(words[at:at + 50]), []).append((i, at))
    cut = {i: {w for s in rows[i]["repeats"] or () for w in range(s["first"], s["last"])} for i in rows}
    again = {i: set() for i in rows}
    for window in places.values():
        if len(window) > 1:
            for i, at in window:
                again[i].update(range(at, at + 50))
            assert sum(not cut[i] & set(range(at, at + 50)) for i, at in window) <= 1
    for i, t in docs:
        assert cut[i] <= again[i] and rows[i]["n_repeated"] == (len(cut[i]) if rows[i]["repeats"] is not None else None)
        assert lower_words(rows[i]["text"]) == [w for k, w in enumerate(lower_words(t)) if k not in cut[i]]
    assert cut_repeats(odd_docs, 50).count() == odd_docs.count() and cut_repeats(odd_docs.limit(0), 50).count() == 0
    with pytest.raises(ValueError):
        cut_repeats(odd_docs, 10)


def test_near_copies_that_depart_at_different_words(spark):
    r = random.Random(5)
    texts = []
    for _ in range(5):
        words = [f"w{r.randrange(5000)}" for _ in range(600)]
        for _ in range(12):
            copy, at = list(words), r.randrange(40)
            while at < len(copy):
                copy[at] = f"edit{len(texts)}x{at}"
                at += r.randrange(30, 90)
            texts.append(copy)

    def passages(words):
        return {tuple(words[at:at + 50]) for at in range(len(words) - 49)}

    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(8)
    left = [lower_words(x["text"]) for x in cut_repeats(docs, 50).collect()]
    original = set().union(*map(passages, texts))
    stays = [p for t in left for p in passages(t) & original]
    assert len(stays) == len(set(stays))
    assert {w for t in left for w in t} == {w for t in texts for w in t}
