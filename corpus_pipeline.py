"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before it kept, and its result is written before the
next one starts.  The last stage gives the corpus in training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.llm import decontaminate, mixing, quality, repeats, simhash
from duesight.llm.staging import Stage
from duesight.llm.tables import read

# A document is dropped if benchmark passages make up more of its words than this.
MAX_BENCHMARK_SHARE = 0.5


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars as the texts now are; emptied documents are left out."""
    whole = changed.where("text is null or text != ''")
    if "n_chars" in docs.columns:
        whole = whole.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return whole.select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents with too high a perplexity for their language and length."""
    rated = quality.rate_quality(docs, quality.trusted_documents(spark, sf_dir), quality.QUANTILE, quality.SLACK)
    return rated.where("accepted").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Documents without an id, or that share one, are told apart by their text.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))
    docs = docs.withColumn("_row", row)
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4, id_column="_row")
    kept = groups.where("_row = component_id").select(F.xxhash64("_row").alias("_kept")).distinct()
    return docs.withColumn("_kept", F.xxhash64("_row")).join(kept, "_kept").dropDuplicates(["_kept"]).drop("_row", "_kept")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one copy of every passage of 50 words or more."""
    return _measured(repeats.cut_repeats(docs, repeats.MIN_WORDS), docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out runs of 10 words of benchmark items, and documents that consist mostly of them."""
    return _measured(decontaminate.decontaminate(docs, read(spark, sf_dir, "benchmark"), 10, MAX_BENCHMARK_SHARE), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in training order by the weights of their sources."""
    return mixing.mix(docs, mixing.cycled_weights(docs, mixing.CYCLE), share=1.5, most=2)


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus made of ``documents``."""
    stage, docs = Stage(spark), read(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stage.table(step(spark, docs, sf_dir))
    return docs
