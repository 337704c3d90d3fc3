import random

import pytest
from pyspark.sql import functions as F

from duesight.llm.sketches import as_text, containment, distinct_shingles, from_text, merged, resemblance, sketch


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates(spark):
    r = random.Random(6)
    words = [str(r.randint(0, 10**6)) for _ in range(3000)]
    pairs = [("", ""), ("a b", "a b"), ("a b", ""), (" ".join(words[:60]), " ".join(words[30:90])),
             (" ".join(words[:2000]), " ".join(words[500:2500])), (" ".join(words), " ".join(words[:1000]))]
    frame = spark.createDataFrame(pairs, "a string, b string").select("a", "b", sketch(F.col("a")).alias("x"), sketch(F.col("b")).alias("y"))
    x, y = F.col("x"), F.col("y")
    for row in frame.select("a", "b", "x", resemblance(x, y).alias("near"), containment(y, x).alias("inside"), from_text(as_text(x)).alias("back"),
                            distinct_shingles(merged(x, y)).alias("n")).collect():
        a, b = shingles(row["a"]), shingles(row["b"])
        loose = 1e-9 if len(a | b) <= 128 else 0.15
        assert row["back"] == row["x"]
        assert row["near"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=loose)
        assert row["inside"] == pytest.approx(len(a & b) / len(b) if b else 1, abs=2 * loose)
        assert row["n"] == pytest.approx(len(a | b), rel=0.3 if len(a | b) >= 128 else 1e-9)


def test_odd_texts(spark, odd_docs):
    rows = odd_docs.select("doc_id", F.size(sketch(F.col("text"))).alias("n")).collect()
    assert sorted((str(r["doc_id"]), r["n"]) for r in rows) == [
        ("1", 0), ("2", 0), ("3", 0), ("4", 1), ("5", 1), ("5", 1), ("5", 1), ("6", 1), ("7", 1), ("8", 3), ("None", 1)]
