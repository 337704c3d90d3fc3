"""Expected return of contact actions and the best action per borrower."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.functions.expressions import clip_unit

KEY = "lead_code"

# Cost list size above which the action table is joined by shuffle rather
# than broadcast.  The list names a handful of contact actions.
MAX_BROADCAST_ACTIONS = 10_000


def _small_actions(costs: DataFrame) -> DataFrame:
    """The cost table, broadcast after checking how many actions it holds."""
    n = costs.limit(MAX_BROADCAST_ACTIONS + 1).count()
    return F.broadcast(costs) if n <= MAX_BROADCAST_ACTIONS else costs


def expected_roi(scored: DataFrame, meta: DataFrame, costs: DataFrame,
                 probability: str = "p") -> DataFrame:
    """expected_net = p * total_due - cost and roi = expected_net / cost (null when cost is 0).

    ``meta`` must be unique on lead_code (see ``encoding.unique_metadata``).
    """
    joined = (scored.join(meta.select(KEY, "total_due"), KEY, "left")
              .join(_small_actions(costs.select("suggested_action", "cost")),
                    "suggested_action", "left"))
    net = F.col(probability) * F.col("total_due") - F.col("cost")
    return joined.select(
        "id", KEY, "suggested_action", F.col(probability).alias("p"), "total_due", "cost",
        net.alias("expected_net"),
        F.when(F.col("cost") != 0, net / F.col("cost")).alias("roi"))


def with_every_action(borrowers: DataFrame, costs: DataFrame) -> DataFrame:
    """Each borrower row repeated once per action of ``costs``, with the action's cost."""
    options = costs.agg(F.array_sort(F.collect_list(F.struct(
        "suggested_action", F.col("cost").cast("double").alias("cost"))))).scalar()
    return (borrowers.select("*", F.explode(options).alias("_a"))
            .select(*borrowers.columns, "_a.suggested_action", "_a.cost"))


def best_action(scored: DataFrame, meta: DataFrame, probability: str = "probability") -> DataFrame:
    """Per borrower, the action with the highest roi; ties by action name; null roi last.

    ``scored`` holds (lead_code, suggested_action, cost, probability).  The
    pick is a ``min_by`` aggregate over an ordering key, which combines
    map-side and needs no sort of the scored rows.
    """
    p = clip_unit(F.col(probability))
    joined = scored.join(meta.select(KEY, "total_due"), KEY, "left")
    net = p * F.col("total_due") - F.col("cost")
    ranked = joined.select(
        KEY, "suggested_action", p.alias("probability"), net.alias("expected_net"),
        F.when(F.col("cost") != 0, net / F.col("cost")).alias("roi"))
    order = F.struct(F.col("roi").isNull(), -F.col("roi"), F.col("suggested_action"))
    pick = F.min_by(F.struct("suggested_action", "probability", "expected_net", "roi"), order)
    return (ranked.groupBy(KEY).agg(pick.alias("_best"))
            .select(KEY, F.col("_best.suggested_action").alias("best_action"),
                    "_best.probability", "_best.expected_net", "_best.roi"))


def submission_roi(submission: DataFrame, test: DataFrame, meta: DataFrame,
                   costs: DataFrame) -> DataFrame:
    """Return on cost of acting on a submission's success probabilities.

    An example is acted on when its expected return (probability x amount
    due) exceeds the action's cost.  One row: examples, examples scored,
    examples acted on, their cost, expected return, net return and roi
    (net return over cost).  ``meta`` must be unique on lead_code.
    """
    rows = (test.select("id", KEY, "suggested_action")
            .join(submission.select("id", F.col("TARGET").alias("p")), "id", "left")
            .join(meta.select(KEY, "total_due"), KEY, "left")
            .join(_small_actions(costs.select("suggested_action", "cost")), "suggested_action", "left"))
    expected = F.col("p") * F.col("total_due")
    act = (expected - F.col("cost")) > 0
    agg = rows.agg(
        F.count(F.lit(1)).alias("examples"),
        F.count("p").alias("scored"),
        F.count_if(act).alias("acted"),
        F.sum(F.when(act, F.col("cost"))).alias("cost"),
        F.sum(F.when(act, expected)).alias("expected_return"))
    return agg.select(
        "examples", "scored", "acted",
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
        F.coalesce("expected_return", F.lit(0.0)).alias("expected_return"),
        (F.coalesce("expected_return", F.lit(0.0)) - F.coalesce("cost", F.lit(0.0))).alias("net_return"),
        F.when(F.col("cost") > 0, (F.col("expected_return") - F.col("cost")) / F.col("cost")).alias("roi"))
