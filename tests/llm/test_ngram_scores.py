import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from duesight.llm import ngram_scores
from duesight.llm.ngram_scores import learn_weights, score_texts



def learn():
    return F.col("doc_id") % 4 != 0


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def plain(rows, weights):
    """n_tokens, n_known, train_tokens, base_score and score of each row, counted in memory."""
    single, pair, before = Counter(), Counter(), Counter()
    for i, text in rows:
        if i is not None and i % 4:
            own = tokens(text)
            single.update(own)
            pair.update(pairwise([None, *own]))
            before.update([None, *own[:-1]])
    total, distinct, out = sum(single.values()), len(single), []
    for i, text in rows:
        own, base, score = tokens(text), 0, 0
        for v, w in pairwise([None, *own]):
            base += math.log10((single[w] + 1) / (total + distinct + 1))
            mixed = weights[before[v].bit_length()]
            score += math.log10(mixed[0] * pair[v, w] / max(before[v], 1) + mixed[1] * single[w] / max(total, 1) + mixed[2] / (distinct + 1))
        out.append((i, len(own), sum(single[w] > 0 for w in own), total, round(base, 6), round(score, 6)))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_bytes", [200, 1 << 25])
def test_equals_counts_in_memory(spark, odd_docs, odd_texts, monkeypatch, shard_bytes):
    monkeypatch.setattr(ngram_scores, "SHARD_BYTES", shard_bytes)
    seen = []
    monkeypatch.setattr(ngram_scores, "learn_weights", lambda *a: seen.append(learn_weights(*a)) or seen[-1])
    got = score_texts(odd_docs, learn()).collect()
    assert all(r["held_out"] == (r["doc_id"] is None or r["doc_id"] % 4 == 0) for r in got)
    rounded = [(*r[:1], *r[2:5], round(r["base_score"], 6), round(r["score"], 6)) for r in got]
    assert sorted(rounded, key=str) == plain(odd_texts, seen[0])


def test_weights_equal_plain_expectation_maximisation():
    cells = np.array([[3, -4, -8, 10], [3, 1, -12, 5], [3, 1, 1, 2], [9, 0, -4, 7]])
    weights, unknown = {3: [1 / 3] * 3, 9: [1 / 3] * 3}, 0.01
    for _ in range(50):
        evidence = {b: [1, 1, 1] for b in weights}
        for b, pair, single, n in cells.tolist():
            parts = [w * s for w, s in zip(weights[b], [0 if pair > 0 else 2 ** (pair / 4), 0 if single > 0 else 2 ** (single / 4), unknown])]
            evidence[b] = [e + n * p / sum(parts) for e, p in zip(evidence[b], parts)]
        weights = {b: [x / sum(e) for x in e] for b, e in evidence.items()}
    got = learn_weights(cells, unknown)
    assert all(np.allclose(got[b], w) for b, w in weights.items())


def test_unseen_texts_are_likelier_than_by_token_counts(spark):
    """Texts made up by a chain of words, in which each word has few successors."""
    chance, rows = random.Random(3), []
    for i in range(2000):
        word, text = chance.randrange(500), []
        for _ in range(60):
            text.append(f"w{word}")
            word = (word * 7 + chance.randrange(3)) % 500
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    base, score = score_texts(docs, learn()).where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert score / (500 * 61) > -0.75 and base / (500 * 61) < -2.5  # a third is 0.48 below 0, one in 500 2.7


def test_no_texts(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), learn()).count() == 0
