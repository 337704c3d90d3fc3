"""The best action for each borrower when some actions can only be carried out so often.

Each scarce action gets a price.  A borrower takes the action with the greatest return after its
price, or none, and prices rise until no more borrowers want a scarce action than there is room
for.  Full use of everything that has a price makes the plan's total return the greatest possible.

How much a borrower would pay at most for an action follows from the other prices, so a new price is an
order statistic, which is found by counting and not by sorting.  Only prices reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.operators.selection import order_statistics
from duesight.operators.stats import KEY
from duesight.sources.output import working_table

# Equal returns are told apart by up to this share of the greatest one, so that a price can't
# turn away all borrowers who are worth the same.
TIE_SHARE = 1e-9

# Prices stop rising when each scarce action has at most this share of borrowers too many.
SPARE_SHARE = 1e-4


def _most(columns: list[Column]) -> Column:
    return F.greatest(*columns) if len(columns) > 1 else columns[0]


def plan_within_capacity(options: DataFrame, capacity: dict[str, int], action: str = "suggested_action",
                         net: str = "expected_net") -> DataFrame:
    """One row of ``options`` for each lead_code, or none of its options, with the greatest total ``net``.

    ``options`` has one row per borrower and action.  At most ``capacity[a]`` borrowers get action
    ``a``; actions that aren't named there have no limit.  A borrower whose options have no positive
    ``net`` gets none, and then all columns but lead_code are null.
    """
    spark = options.sparkSession
    details = [c for c in options.columns if c != KEY]
    scarce = sorted(capacity)
    value = F.when(F.col(net) > 0, F.col(net).cast("double"))
    greatest = options.agg(F.max(value)).first()[0] or 0.0
    nudge = (F.xxhash64(KEY, action) / float(2**64) + 0.5) * (TIE_SHARE * greatest)
    named = F.coalesce(F.col(action).isin(scarce), F.lit(False))
    chosen = options.select(KEY, F.col(action).alias("_action"), F.struct(*details).alias("_row"),
                            F.when(named, value + nudge).otherwise(value).alias("_value"), named.alias("_scarce"))
    one_each = chosen.groupBy(KEY).agg(
        F.max_by(F.struct("_value", "_row"), F.when(~F.col("_scarce"), F.col("_value"))).alias("free"),
        *[F.max_by(F.struct("_value", "_row"), F.when(F.col("_action") == a, F.col("_value"))).alias(f"scarce{i}")
          for i, a in enumerate(scarce)])
    borrowers = working_table(spark, one_each)

    prices = dict.fromkeys(range(len(scarce)), 0.0)
    zero = F.lit(0.0)

    def left(i: int) -> Column:
        """Return of a scarce action after its price."""
        return F.coalesce(F.col(f"scarce{i}._value") - F.lit(prices[i]), zero)

    def would_pay(i: int) -> Column:
        """The price below which a borrower takes action ``i``."""
        others = [left(j) for j in prices if j != i]
        return F.col(f"scarce{i}._value") - _most([zero, F.coalesce("free._value", zero), *others])

    def clearing_price(i: int) -> float:
        """The price at which as many borrowers as there is room for take action ``i``, the others' prices given."""
        room = max(capacity[scarce[i]], 0)
        offers = borrowers.select(would_pay(i).alias("offer")).where("offer > 0")
        around = sorted(order_statistics(offers, "offer", lambda n: [n - room - 1, n - room] if n > room else []).values())
        if not around:
            return 0.0
        return sum(around) / len(around) if room else around[-1] * 2

    crowded = list(prices)
    while crowded:
        for i in crowded:
            prices[i] = max(prices[i], clearing_price(i))
        takers = borrowers.agg(*[F.count_if(would_pay(i) > prices[i]) for i in prices]).first()
        crowded = [i for i in prices if takers[i] > capacity[scarce[i]] * (1 + SPARE_SHARE)]
    # The few who are still too many go without, so that no capacity is exceeded.
    limits = {i: max(prices[i], clearing_price(i)) for i in prices}
    taken = [F.when(would_pay(i) > limits[i], F.col(f"scarce{i}._row")) for i in prices]
    pick = F.coalesce(*taken, F.when(F.col("free._value") > 0, F.col("free._row")))
    return borrowers.select(KEY, pick.alias("pick")).select(KEY, *[F.col(f"pick.{c}").alias(c) for c in details])
