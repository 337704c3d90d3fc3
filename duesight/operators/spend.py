"""What contacts cost and whom they reached, with all subtotals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.functions.expressions import null_tokens
from duesight.operators.encoding import unique_metadata
from duesight.operators.stats import KEY

ALL, UNKNOWN = "(all)", "(unknown)"
LEVELS = ("month", "dpd_bucket", "action")


def channel_spend(contacts: dict[str, tuple[DataFrame, str, Column]], meta: DataFrame, costs: DataFrame) -> DataFrame:
    """Contacts, borrowers, reached contacts and spend by month, delinquency bucket and action.

    ``contacts`` gives for each action its log, the log's time column and a condition for a contact that
    reached the borrower.  A level of ``(all)`` stands for the total over it, ``(unknown)`` for a missing
    month or bucket.  Actions without a cost are free.  Contacts are added up by borrower and month before the
    metadata is joined, so a very active borrower is a few rows there.
    """
    rows = reduce(DataFrame.unionByName, [
        log.select(KEY, F.date_format(time, "yyyy-MM").alias("month"), F.lit(action).alias("action"),
                   F.coalesce(reached, F.lit(False)).cast("long").alias("reached"))
        for action, (log, time, reached) in contacts.items()])
    rows = rows.groupBy(KEY, "month", "action").agg(F.count("*").alias("contacts"), F.sum("reached").alias("reached"))
    rows = rows.join(unique_metadata(meta), KEY, "left").join(
        costs.select(F.col("suggested_action").alias("action"), "cost"), "action", "left")
    rows = rows.select(KEY, F.coalesce("month", F.lit(UNKNOWN)).alias("month"),
                       F.coalesce(null_tokens("dpd_bucket"), F.lit(UNKNOWN)).alias("dpd_bucket"), "action", "contacts", "reached",
                       (F.col("contacts") * F.coalesce("cost", F.lit(0.0))).alias("spend"))
    totals = rows.cube(*LEVELS).agg(F.sum("contacts").alias("contacts"), F.count_distinct(KEY).alias("borrowers"),
                                    F.sum("reached").alias("reached"), F.sum("spend").alias("spend")).where("contacts > 0")
    return totals.select(*[F.coalesce(c, F.lit(ALL)).alias(c) for c in LEVELS], "contacts", "borrowers", "reached", "spend",
                         F.when(F.col("reached") > 0, F.col("spend") / F.col("reached")).alias("cost_per_reached"))
