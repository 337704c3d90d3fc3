"""Examples, borrower metadata and categorical encodings.

One-hot indicators are named after the categories (actions, delinquency buckets, state
spellings), so these names are brought to the driver.  Integer codes are joined from a table of
the categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesight.functions.expressions import log_amount, null_tokens

KEY = "lead_code"
CATEGORICAL_COLUMNS = ("suggested_action", "dpd_bucket", "state")


def examples(train: DataFrame, test: DataFrame) -> DataFrame:
    """Labelled and unlabelled examples in one frame, tagged by ``split``."""
    return (train.select("id", F.lit("train").alias("split"), KEY, "suggested_action", "TARGET")
            .unionByName(test.select("id", F.lit("test").alias("split"), KEY, "suggested_action",
                                     F.lit(None).cast("double").alias("TARGET"))))


def unique_metadata(meta: DataFrame) -> DataFrame:
    """Borrower metadata, one row per lead_code; reading a repeated lead_code fails the job."""
    per_key = meta.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("total_due").alias("total_due"),
        F.first("dpd_bucket").alias("dpd_bucket"),
        F.first("state").alias("state"))
    checked = per_key.where(
        F.when(F.col("_rows") > 1,
               F.raise_error(F.concat(F.lit("lead_meta repeats lead_code "), F.col(KEY))))
        .otherwise(F.lit(True)))
    return checked.drop("_rows")


def joined_once(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """``rows`` with the metadata of their lead_code; any repeated lead_code in ``meta`` fails the job.

    The check filters the result, so it also holds where no metadata column is read and the
    optimizer leaves out the join.
    """
    most = meta.where(F.col(KEY).isNotNull()).groupBy(KEY).count().agg(F.max("count")).scalar()
    unique = F.when(most > 1, F.raise_error(F.lit("lead_meta repeats a lead_code"))).otherwise(F.lit(True))
    return rows.join(unique_metadata(meta), KEY, "left").where(unique)


def join_metadata(train: DataFrame, test: DataFrame, meta: DataFrame) -> DataFrame:
    """Every example with the metadata row of equal lead_code (all null when none)."""
    return joined_once(examples(train, test), meta).select(
        "id", "split", KEY, "suggested_action", "TARGET", "total_due", "dpd_bucket", "state")


def describe(rows: DataFrame, meta: DataFrame, keep: list[str]) -> DataFrame:
    """Rows keyed by lead_code with amount due, its log, and cleaned bucket and state."""
    joined = joined_once(rows, meta)
    return joined.select(
        *keep, "total_due", log_amount("total_due").alias("log_total_due"),
        null_tokens("dpd_bucket").alias("dpd_bucket"),
        null_tokens("state").alias("state"))


def static_features(train: DataFrame, test: DataFrame, meta: DataFrame) -> DataFrame:
    """Examples with metadata, missing tokens nulled and the log-scaled amount due."""
    return describe(examples(train, test), meta,
                    ["id", "split", KEY, "suggested_action", "TARGET"])


def vocabulary(static: DataFrame, columns=CATEGORICAL_COLUMNS,
               by: str | None = None) -> list[tuple]:
    """Distinct non-null values of each column, as sorted (column, value[, by]) tuples."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in columns]))
    keep = [by] if by else []
    values = (static.select(*keep, pairs.alias("p"))
              .select(*keep, "p.column", "p.value")
              .where(F.col("value").isNotNull()).distinct())
    rows = values.collect()
    if by:
        return sorted((r["column"], r["value"], r[by]) for r in rows)
    return sorted((r["column"], r["value"]) for r in rows)


def indicator_name(column: str, value: str) -> str:
    return f"{column}_{value}"


def indicator(column: str, value: str) -> Column:
    """1 when the column equals ``value`` exactly, else 0 (null gives 0)."""
    return F.when(F.col(column) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def indicator_map(entries: list[tuple[str, str]]) -> Column:
    """map<string,int> of every vocabulary name to its indicator."""
    if not entries:
        return F.create_map().cast("map<string,int>")
    parts = []
    for column, value in entries:
        parts += [F.lit(indicator_name(column, value)), indicator(column, value)]
    return F.create_map(*parts)


def one_hot(static: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Indicators over one vocabulary spanning train and test; no level dropped."""
    entries = vocabulary(static, columns)
    return static.select("id", "split", indicator_map(entries).alias("indicators"))


def align_union_schema(static: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Each split's own indicator names, then the union of both name sets on both sides.

    A name only the other split holds is 0 on every row of this split, and a
    name the split holds keeps its value, so each side carries the same map
    keys with no value changed.
    """
    per_split = vocabulary(static, columns, by="split")
    union = sorted({(c, v) for c, v, _ in per_split})
    return static.select("id", "split", indicator_map(union).alias("indicators"))


def label_codes(static: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Integer codes by code-point order of one shared vocabulary; null gets the size k."""
    out = static.select("id", *columns)
    for c in columns:
        values = static.where(F.col(c).isNotNull()).select(c).distinct()
        codes = values.select(c, (F.row_number().over(Window.orderBy(c)) - 1).alias(f"{c}_code"))
        size = values.agg(F.count("*").cast("int")).scalar()
        out = out.join(codes, c, "left").withColumn(f"{c}_code", F.coalesce(f"{c}_code", size))
    return out.select("id", *[f"{c}_code" for c in columns])
