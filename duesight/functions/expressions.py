"""Native column expressions for flags, parsing, ratios and recency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WhatsApp funnel stages as spelled in the logs, each stage counting every
# later stage too: sent, delivered, read, replied.  Matching is exact.
SENT_STATUSES = ("sent", "DELIVERED", "READ", "REPLIED")
DELIVERED_STATUSES = ("DELIVERED", "READ", "REPLIED")
READ_STATUSES = ("READ", "REPLIED")
REPLIED_STATUSES = ("REPLIED",)

ANSWERED = "ANSWERED"
SMS_DELIVERED = "DELIVERED"

# Text that reads as a decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Field values read as missing by the CSV exports' producer: the empty string
# and these tokens, matched exactly.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_set_flag(c: str | Column, values) -> Column:
    """1 when the value is one of ``values`` exactly, else 0 (null gives 0)."""
    return F.when(_col(c).isin(*values), F.lit(1)).otherwise(F.lit(0))


def exact_flag(c: str | Column, value: str) -> Column:
    """1 when the value equals ``value`` exactly, else 0 (null gives 0)."""
    return F.when(_col(c) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def funnel_flags(status: str | Column = "status") -> list[Column]:
    """The four cumulative WhatsApp funnel flags, named is_sent .. is_replied."""
    return [
        in_set_flag(status, SENT_STATUSES).alias("is_sent"),
        in_set_flag(status, DELIVERED_STATUSES).alias("is_delivered"),
        in_set_flag(status, READ_STATUSES).alias("is_read"),
        in_set_flag(status, REPLIED_STATUSES).alias("is_replied"),
    ]


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+\z", "")


def duration_value(c: str | Column = "duration") -> Column:
    """Call duration text as a number; anything that is not a decimal number is 0.

    Never null, whatever stands at the end of the text.  ``NaN``, ``inf``, ``1,204`` and ``00:01:05`` give 0 because
    they fail the pattern; the cast only sees text the pattern accepts.
    """
    text = strip_ws(c)
    return F.coalesce(F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")), F.lit(0.0))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator when the denominator is above 0, else 0.0."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end`` (null if either is)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def log_amount(c: str | Column = "total_due") -> Column:
    """ln(1 + x) for x above -1, else null."""
    x = _col(c)
    return F.when(x > -1, F.log1p(x))


def clip_unit(c: str | Column) -> Column:
    """Clamp into [0, 1]; null stays null."""
    x = _col(c)
    return F.when(x < 0, F.lit(0.0)).when(x > 1, F.lit(1.0)).otherwise(x.cast("double"))


def binarize(c: str | Column = "TARGET", threshold: float = 0.5) -> Column:
    """1 when strictly above ``threshold``; 0 otherwise, including null and NaN."""
    x = _col(c)
    return F.when(~F.isnan(x) & (x > F.lit(threshold)), F.lit(1)).otherwise(F.lit(0))


def null_tokens(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """Null when the text equals one of the missing tokens, else the text as is."""
    x = _col(c)
    return F.when(x.isin(*tokens), F.lit(None).cast("string")).otherwise(x)
