"""Text quality by the perplexity of a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of runs of ``ORDER`` bytes of UTF-8, so every
script is told apart and the count tables grow with the text.  Counts are spread by context, and
each length is joined to the next shorter one.  Most of a text consists of runs that are common in
the corpus; their probabilities are sent to all workers, up to a fixed number of runs.  Rarer runs
are joined to the documents that hold them.  Each language has its own limits, by length of text,
taken from the perplexities of trusted documents that the model hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duesight.llm.arrow_text import pieces
from duesight.llm.staging import Stage
from duesight.llm.tables import read
from duesight.session import ship_package

ORDER = 5
# Runs whose probabilities every worker holds, at 12 bytes each.
COMMON_RUNS = 4_000_000
# One trusted document in so many isn't learned from, but sets the limits.
HELD_OUT = 5
LEAST_TRUSTED = 20
# More ids than these aren't broadcast but joined by a shuffle.
_BROADCAST_IDS = 5_000_000
_MERGE_RUNS = 1 << 21

# White space and control characters count as a space, which leaves 0 for the start of a text.
_BYTE = np.maximum(np.arange(256), 32)
_BYTES = 224


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte of some texts with the ``ORDER`` - 1 before it, as one number."""
    values = _BYTE[data]
    runs = values.copy()
    for back in range(1, ORDER):
        runs[back:] |= values[:-back] << 8 * back
    for place in range(ORDER - 1):
        runs[offsets[:-1][np.diff(offsets) > place] + place] &= (1 << 8 * (place + 1)) - 1
    return runs


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    joined, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    first = np.flatnonzero(np.append(True, joined[1:] != joined[:-1])) if len(joined) else np.empty(0, int)
    return joined[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct runs with their number in texts to learn from, and in all texts."""
    def rows() -> pa.RecordBatch:
        found, count = _merged(keys, counts)
        return pa.RecordBatch.from_arrays([pa.array(found >> 1), pa.array(count * (found & 1)), pa.array(count)], names=["run", "n", "places"])

    keys, counts, size = [], [], 0
    for batch in batches:
        learn = batch["learn"].to_numpy(zero_copy_only=False).astype(np.int64)
        for first, length, data, offsets in pieces(batch["text"]):
            marked = byte_runs(data, offsets) << 1 | np.repeat(learn[first:first + length], np.diff(offsets))
            found, count = np.unique(marked, return_counts=True)
            keys.append(found)
            counts.append(count)
            size += len(found)
            if size > _MERGE_RUNS:
                merged = _merged(keys, counts)
                keys, counts, size = [merged[0]], [merged[1]], len(merged[0])
                if size > _MERGE_RUNS // 2:
                    yield rows()
                    keys, counts, size = [], [], 0
    if keys:
        yield rows()


def _discounts(runs: DataFrame) -> list[float]:
    """The modified Kneser-Ney discounts of counts 1, 2, and 3 or more."""
    n = [x or 0 for x in runs.agg(*[F.sum((F.col("n") == k).cast("long")) for k in (1, 2, 3, 4)]).first()]
    if not n[0] or not n[1]:
        return [0.5, 0.5, 0.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) if n[k - 1] else 0.5 for k in (1, 2, 3)]


def _chances(stage: Stage, runs: DataFrame, length: int) -> DataFrame:
    """(run, chance) of the last byte of every run after the bytes before it.

    ``runs`` has each run once with its count n, which is 0 for runs that trusted text doesn't hold.
    """
    d = _discounts(runs)
    discount = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
    context = Window.partitionBy(F.shiftright("run", 8))  # at most 256 runs
    runs = runs.select("run", "n", discount.alias("discount"), F.sum("n").over(context).alias("total"),
                       F.sum(discount).over(context).alias("left"))
    if length == 1:
        shorter = F.lit(1 / _BYTES)
    else:
        suffix = F.col("run").bitwiseAND((1 << 8 * (length - 1)) - 1)
        followers = stage.table(runs.groupBy(suffix.alias("run")).agg(F.sum((F.col("n") > 0).cast("long")).alias("n")))
        lower = _chances(stage, followers, length - 1).toDF("suffix", "shorter")
        shorter, runs = F.col("shorter"), runs.withColumn("suffix", suffix).join(lower, "suffix")
    own = (F.col("n") - F.col("discount") + F.col("left") * shorter) / F.col("total")
    return runs.select("run", F.when(F.col("total") > 0, own).otherwise(shorter).alias("chance"))


@dataclass
class Model:
    """Log probabilities of all runs of a corpus: common ones as sorted arrays, the others as a table of (run, log)."""

    runs: np.ndarray
    logs: np.ndarray
    rare: DataFrame | None


def train(texts: DataFrame, learn: Column, text_column: str = "text", common_runs: int = COMMON_RUNS) -> Model:
    """A model of the rows of ``texts`` for which ``learn`` is true, which can score all texts of ``texts``."""
    ship_package(texts.sparkSession)
    stage = Stage(texts.sparkSession)
    runs = stage.table(
        texts.select(F.coalesce(learn, F.lit(False)).alias("learn"), F.col(f"`{text_column}`").cast("string").alias("text"))
        .mapInArrow(_count_batches, "run long, n long, places long")
        .groupBy("run").agg(F.sum("n").alias("n"), F.sum("places").alias("places")))
    held, least = 0, 0
    powers = runs.groupBy(F.floor(F.log2("places")).alias("power")).count().orderBy(F.desc("power"))
    for power, count in powers.collect():  # 63 rows at most
        held += count
        if held > common_runs:
            least = 2 ** (power + 1)
            break
    logs = _chances(stage, runs.select("run", "n"), ORDER).select("run", F.log("chance").cast("float").alias("log"))
    rare = None
    if least:
        logs = stage.table(logs.join(runs.select("run", "places"), "run"))
        rare = logs.where(F.col("places") < least).select("run", "log")
        logs = logs.where(F.col("places") >= least)
    rows = logs.select("run", "log").toArrow().sort_by("run")
    return Model(rows["run"].to_numpy(), rows["log"].to_numpy(), rare)


def _score_batches(batches: Iterator[pa.RecordBatch], text: int, model: Broadcast[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Each row with its number, its bytes, the log probability of its common runs, and its rare runs."""
    row, (known, logs) = TaskContext.get().partitionId() << 33, model.value
    for batch in batches:
        for first, length, data, offsets in pieces(batch["own"].field(text).cast(pa.string())):
            runs = byte_runs(data, offsets)
            place = np.minimum(np.searchsorted(known, runs), max(len(known) - 1, 0))
            common = known[place] == runs if len(known) else np.zeros(len(runs), dtype=bool)
            log = np.zeros(len(runs))
            log[common] = logs[place[common]]
            sums = np.append(0, np.cumsum(log))
            rare_before = np.append(0, np.cumsum(~common))
            yield pa.RecordBatch.from_arrays(
                [batch["own"].slice(first, length), pa.array(np.arange(row, row + length)), pa.array(np.diff(offsets)),
                 pa.array(np.diff(sums[offsets])),
                 pa.ListArray.from_arrays(pa.array(rare_before[offsets].astype(np.int32)), pa.array(runs[~common]))],
                names=["own", "row", "bytes", "log", "rare"])
            row += length


def perplexities(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Each row of ``docs`` as one column, own, with its bytes and perplexity, which is infinite for a null or empty text."""
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"))
    schema = T.StructType([rows.schema["own"], T.StructField("row", T.LongType()), T.StructField("bytes", T.LongType()),
                           T.StructField("log", T.DoubleType()), T.StructField("rare", T.ArrayType(T.LongType()))])
    common = spark.sparkContext.broadcast((model.runs, model.logs))
    rows, log = rows.mapInArrow(partial(_score_batches, text=docs.columns.index(text_column), model=common), schema), F.col("log")
    if model.rare is not None:
        rows = Stage(spark).table(rows)  # fixes the row numbers
        sums = rows.select("row", F.explode("rare").alias("run")).join(model.rare.toDF("run", "rare_log"), "run")
        rows = rows.join(sums.groupBy("row").agg(F.sum("rare_log").alias("rare_log")), "row", "left")
        log = log + F.coalesce("rare_log", F.lit(0.0))
    perplexity = F.when(F.col("bytes") > 0, F.exp(-log / F.col("bytes"))).otherwise(float("inf"))
    return rows.select("own", "bytes", perplexity.alias("perplexity"))


def rate_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float, slack: float, id_column: str = "doc_id",
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``docs`` with perplexity, max_perplexity and accepted added.

    ``trusted_ids`` has one column with the ids of trusted documents.  The limit for a text is the
    ``quantile`` of the perplexities, times ``slack``, of trusted documents that the model hasn't
    seen, with the same language and about the same length, since short texts vary more.  Where
    these are fewer than ``LEAST_TRUSTED``, the whole language counts, and then all languages.
    Empty texts are rejected.  Without any trusted text there is no limit, and all others stay.
    """
    ids = trusted_ids.toDF("trusted").distinct()
    ids = F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids
    texts = docs.select(F.col(id_column).alias("id"), F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
    texts = texts.join(ids, F.col("id") == F.col("trusted"), "left")
    held_out = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    model = train(texts, F.col("trusted").isNotNull() & ~held_out)

    size = F.floor(F.log2("bytes"))
    unseen = perplexities(texts.where(F.col("trusted").isNotNull() & held_out).select("lang", "text"), model).where("bytes > 0")
    limits = Stage(docs.sparkSession).table(
        unseen.select(F.coalesce("own.lang", F.lit("")).alias("of_lang"), size.alias("of_size"), "perplexity")
        .rollup("of_lang", "of_size").agg((F.percentile_approx("perplexity", quantile, 10_000) * slack).alias("most"), F.count("*").alias("n"))
        .where((F.col("n") >= LEAST_TRUSTED) | F.col("of_lang").isNull()))
    overall = limits.where("of_lang is null").select("most").first()
    overall = overall[0] if overall and overall[0] is not None else float("inf")
    by_lang = limits.where("of_lang is not null and of_size is null").select("of_lang", F.col("most").alias("most_of_lang"))
    by_size = limits.where("of_size is not null").select("of_lang", "of_size", F.col("most").alias("most_of_size"))

    rated = perplexities(docs, model, text_column).withColumn(
        "of_lang", F.coalesce(F.col(f"own.`{lang_column}`").cast("string"), F.lit(""))).withColumn("of_size", size)
    rated = rated.join(by_size, ["of_lang", "of_size"], "left").join(by_lang, "of_lang", "left")
    limit = F.coalesce("most_of_size", "most_of_lang", F.lit(overall))
    own = [F.col(f"own.`{c}`") for c in docs.columns if c not in ("perplexity", "max_perplexity", "accepted")]
    return rated.select(*own, "perplexity", limit.alias("max_perplexity"),
                        ((F.col("perplexity") <= limit) & (F.col("bytes") > 0)).alias("accepted"))


QUANTILE, SLACK = 0.99, 1.05


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return read(spark, sf_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity of each of ``documents`` and whether it is low enough for its language and length."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    return rate_quality(docs, trusted_documents(spark, sf_dir), QUANTILE, SLACK).drop("text")
