"""Example-level jobs: metadata, encodings, the model matrix, target bins and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.operators import as_of, bins, encoding, folds
from duesight.operators.customer360 import CUSTOMER_360_COLUMNS
from duesight.plans import features
from duesight.plans.matrix import build_matrix
from duesight.sources.tables import Tables


def static_frame(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return encoding.static_features(t.train_actions, t.test_actions, t.lead_meta)


def join_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Every example with its borrower's amount due, bucket and state; fails on repeated keys."""
    t = Tables(spark, root)
    return encoding.join_metadata(t.train_actions, t.test_actions, t.lead_meta)


def static_features(spark: SparkSession, root: str) -> DataFrame:
    """Examples with metadata (missing tokens nulled) and the log-scaled amount due."""
    return static_frame(spark, root)


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Indicator map per example over one train-and-test vocabulary."""
    return encoding.one_hot(static_frame(spark, root))


def align_union_schema(spark: SparkSession, root: str) -> DataFrame:
    """Indicator maps whose names are the union of the train and test name sets."""
    return encoding.align_union_schema(static_frame(spark, root))


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes of suggested_action, dpd_bucket and state from one vocabulary."""
    return encoding.label_codes(static_frame(spark, root))


def join_features(spark: SparkSession, root: str) -> DataFrame:
    """Every example with its borrower's customer-360 row (nulls kept)."""
    t = Tables(spark, root)
    ex = encoding.examples(t.train_actions, t.test_actions)
    c360 = features.customer_360(spark, root)
    return ex.join(c360, "lead_code", "left").select("id", "split", *CUSTOMER_360_COLUMNS)


def timed_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every example with the time at which its action was suggested, null if that isn't known."""
    t = Tables(spark, root)
    times = (t.train_action_times.select("id", F.lit("train").alias("split"), "suggested_at")
             .unionByName(t.test_action_times.select("id", F.lit("test").alias("split"), "suggested_at")))
    return encoding.examples(t.train_actions, t.test_actions).join(times, ["id", "split"], "left")


def features_as_of_action(spark: SparkSession, root: str) -> DataFrame:
    """Each example's engagement features from contacts before its action was suggested.

    A model that learns from these can't see how the borrower was contacted afterwards.
    """
    t = Tables(spark, root)
    rows = timed_examples(spark, root).select("id", "split", "lead_code", "suggested_at")
    return as_of.features_before(rows, "suggested_at", t.whatsapp_activity, t.call_placed, t.teleco_callback)


def model_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Identical, name-sorted feature vectors for train and test examples."""
    matrix, _ = build_matrix(static_frame(spark, root), features.customer_360(spark, root))
    return matrix


def binarize_target(spark: SparkSession, root: str) -> DataFrame:
    """label = 1 when TARGET > 0.5."""
    return bins.binary_label(Tables(spark, root).train_actions)


def quantile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Up to five equal-frequency bins of TARGET from exact quantiles."""
    return bins.quantile_bins(Tables(spark, root).train_actions)


def approx_quantile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Target bins from approximate quantiles."""
    return bins.quantile_bins(Tables(spark, root).train_actions, approximate=True)


def dense_label_index(spark: SparkSession, root: str) -> DataFrame:
    """Target bins renumbered 0..k-1 over the bins that occur."""
    return bins.dense_index(quantile_bins(spark, root)).select("id", "bin", "label_index")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five folds balanced within each target bin, seed 42."""
    strata = bins.quantile_bins(Tables(spark, root).train_actions)
    return folds.stratified_folds(strata, "bin", k=5, seed=42)



def borrower_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five folds balanced within each target bin that keep all rows of a borrower together."""
    train = Tables(spark, root).train_actions
    strata = bins.quantile_bins(train).select("id", F.col("bin").alias("stratum"))
    return folds.group_folds(train.select("id", "lead_code").join(strata, "id"), "lead_code", "stratum")
