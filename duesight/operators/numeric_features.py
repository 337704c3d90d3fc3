"""Feature vectors from whatever numeric columns the examples have.

The columns are found once from the schemas of the examples, saved with their types, and applied to
later data by name.  So a new input column becomes a feature without a change to any job, and a
model keeps getting the features it was fitted on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Numeric columns that say which example it is or what came of it.
NO_FEATURES = ("id", "TARGET")


def numeric_columns(df: DataFrame) -> dict[str, str]:
    """Types of the whole-number, floating-point and decimal columns, by name."""
    return {f.name: f.dataType.simpleString() for f in df.schema if isinstance(f.dataType, T.NumericType)}


@dataclass(frozen=True)
class NumericFeatures:
    """Names and types of the features, in code-point order of the names."""

    columns: tuple[tuple[str, str], ...]

    @classmethod
    def of(cls, *examples: DataFrame, without: tuple[str, ...] = NO_FEATURES) -> NumericFeatures:
        """The numeric columns that all of ``examples`` have; types are those of the first."""
        first, *others = map(numeric_columns, examples)
        shared = set(first).intersection(*others).difference(without)
        return cls(tuple((name, first[name]) for name in sorted(shared)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the list to a new folder."""
        rows = [(i, *column) for i, column in enumerate(self.columns)]
        spark.createDataFrame(rows, "place int, name string, type string").coalesce(1).write.json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NumericFeatures:
        rows = spark.read.schema("place int, name string, type string").json(path).orderBy("place").collect()
        return cls(tuple((r["name"], r["type"]) for r in rows))

    def vectors(self, examples: DataFrame, *keep: str, name: str = "features") -> DataFrame:
        """``keep`` and the features as an array of doubles, nulls kept; an absent or non-numeric feature is an error."""
        found = numeric_columns(examples)
        missing = [column for column, _ in self.columns if column not in found]
        if missing:
            raise ValueError(f"examples have no numeric column {', '.join(missing)}")
        values = [F.col(f"`{column}`").cast("double") for column, _ in self.columns]
        return examples.select(*keep, F.array(*values).cast("array<double>").alias(name))

    def changes(self, examples: DataFrame, without: tuple[str, ...] = NO_FEATURES) -> list[tuple[str, str | None, str | None]]:
        """(column, saved type, type now) of every numeric column that is new, gone or of another type."""
        saved, now = dict(self.columns), {c: t for c, t in numeric_columns(examples).items() if c not in without}
        return [(c, saved.get(c), now.get(c)) for c in sorted({*saved, *now}) if saved.get(c) != now.get(c)]
