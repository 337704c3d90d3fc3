import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from duesight.llm.quality import ORDER, perplexities, rate_quality, train


def invented(r, alphabet, words):
    return " ".join("".join(r.choice(alphabet) for _ in range(r.randint(2, 6))) for _ in range(words))


def plain_model(texts):
    """chance(context, byte) of a modified Kneser-Ney model, straight from its definition."""
    levels = {ORDER: Counter()}
    for text in texts:
        data = bytes(ORDER - 1) + bytes(max(b, 32) for b in text.encode())
        levels[ORDER].update(data[i:i + ORDER] for i in range(len(data) - ORDER + 1))
    for length in range(ORDER - 1, 0, -1):
        levels[length] = Counter(run[1:] for run in levels[length + 1])
    discounts, followers = {}, defaultdict(list)
    for length, runs in levels.items():
        n = [sum(c == k for c in runs.values()) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else None
        discounts[length] = [0.5 if y is None or not n[k - 1] else min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05)
                             for k in (1, 2, 3)]
        for run, count in runs.items():
            followers[run[:-1]].append(count)

    def chance(context, byte):
        shorter = chance(context[1:], byte) if context else 1 / 224
        seen, d = followers[context], discounts[len(context) + 1]
        if not seen:
            return shorter
        count = levels[len(context) + 1][context + bytes([byte])]
        left = sum(d[min(c, 3) - 1] for c in seen)
        return (count - (d[min(count, 3) - 1] if count else 0) + left * shorter) / sum(seen)

    return chance


@pytest.mark.parametrize("common_runs", [1_000_000, 300, 0])
def test_equals_a_plain_model(spark, common_runs):
    r = random.Random(0)
    texts = [invented(r, "abcdeé中", 12) for _ in range(40)] + ["", None, "a", "a\tb\n", "abc", "\x00", "abc", invented(r, "xyz", 9)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string").repartition(3)
    model = train(docs, F.col("id") % 2 == 0, common_runs=common_runs)
    assert len(model.runs) <= common_runs and (model.rare is None) == (common_runs == 1_000_000)
    chance = plain_model([t or "" for t in texts[::2]])
    assert sum(chance(b"bcde"[-ORDER + 1:], b) for b in range(32, 256)) == pytest.approx(1)
    found = {x["own"]["id"]: x["perplexity"] for x in perplexities(docs, model).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        data = bytes(ORDER - 1) + bytes(max(b, 32) for b in (text or "").encode())
        logs = [math.log(chance(data[j:j + ORDER - 1], data[j + ORDER - 1])) for j in range(len(data) - ORDER + 1)]
        assert found[i] == pytest.approx(math.exp(-sum(logs) / len(logs)) if logs else math.inf, rel=1e-5)


def test_more_trusted_text_lowers_the_perplexity_of_new_text(spark):
    r = random.Random(1)
    words = [invented(r, "abcdefghij", 1) for _ in range(400)]
    docs = spark.createDataFrame([(i, " ".join(r.choices(words, k=40))) for i in range(500)], "id long, text string")
    means = [perplexities(docs.where("id >= 400"), train(docs, F.col("id") < seen)).agg(F.avg("perplexity")).first()[0]
             for seen in (20, 100, 400)]
    assert means[0] > 1.1 * means[1] > 1.1 * means[2]


def test_held_out_text_is_told_from_noise(spark, odd_docs):
    r = random.Random(4)
    good = [(i, invented(r, "abcde", 60), "en") for i in range(200)]
    noise = [(1000 + i, invented(r, "XYZ#%5", 60), "en") for i in range(100)]
    docs = spark.createDataFrame(good + noise + [(5000, None, "en"), (5001, "", None)], "doc_id long, text string, lang string")
    rated = {x["doc_id"]: x["accepted"] for x in rate_quality(docs, spark.range(0, 100), 0.99, 1.2).collect()}
    assert sum(rated[i] for i in range(100, 200)) >= 98  # never seen in training
    assert not any(rated[i] for i in [*range(1000, 1100), 5000, 5001])
    untrained = rate_quality(odd_docs, spark.range(0), 0.99, 1.2)
    assert untrained.where("accepted").count() == 9 and rate_quality(odd_docs.limit(0), spark.range(3), 0.99, 1.2).count() == 0
