"""A stored customer-360 table merged batch by batch instead of rebuilt.

The table stores the mergeable per-borrower statistics of
:mod:`duesight.operators.stats` (counts, sums, maxima; the null key kept as
its own group for the recency anchors).  A batch is reduced to the same
statistics and merged into the stored ones with the same sum/max merge, so
after any sequence of batches the statistics equal those of one pass over
all rows.  Rates, averages and recency are computed when the table is read,
so a batch also moves the recency of borrowers it does not touch.

Borrowers are spread over buckets by a hash of their key, and a merge writes
anew only the buckets that the batch touches.  Then a row with the batch
number and the current folder of every bucket is appended to a ledger.  A
batch number already in the ledger is skipped, so replaying a batch after a
crash counts its rows once; folders that no ledger row names are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from duesight.operators.customer360 import features_from_stats
from duesight.operators.stats import KEY, aggregate_stats, log_stats, typed_empty_stats
from duesight.sources.files import Files
from duesight.sources.output import working_table

LOG_KEYS = {"whatsapp_activity": "wa", "ai_sms_callback": "sms", "call_placed": "cp",
            "teleco_callback": "cb"}

# One task merges one bucket: choose so many that a bucket's borrowers fit well into a task.
BUCKETS = 16


class FeatureStore:
    """The stored table under ``root``; the number of buckets is fixed by its first batch."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger_path = f"{self.root}/ledger"
        self._buckets = buckets

    def applied(self) -> list[Row]:
        """(sequence, batch, buckets, folders by bucket) after every merged batch, in merge order."""
        if not Files(self.spark).exists(self.ledger_path):
            return []
        return sorted(self.spark.read.parquet(self.ledger_path).collect(), key=lambda r: r["sequence"])

    def _read(self, folders: list[str]) -> DataFrame:
        empty = typed_empty_stats(self.spark, tuple(LOG_KEYS.values()))
        return self.spark.read.schema(empty.schema).parquet(*folders) if folders else empty

    def stats(self) -> DataFrame | None:
        done = self.applied()
        return self._read(sorted(done[-1]["folders"].values())) if done else None

    def apply(self, batch: int, logs: dict[str, DataFrame]) -> bool:
        """Merge one numbered batch of log rows; False when the batch was merged before."""
        return self.merge(batch, log_stats({LOG_KEYS[name]: df for name, df in logs.items()}))

    def merge(self, batch: int, stats: DataFrame) -> bool:
        """Merge the statistics of one numbered batch; False when the batch was merged before."""
        done = self.applied()
        if any(row["batch"] == batch for row in done):
            return False
        buckets = done[-1]["buckets"] if done else self._buckets
        folders = dict(done[-1]["folders"]) if done else {}
        bucket = F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int").alias("bucket")
        incoming = working_table(self.spark, stats)
        touched = [row["bucket"] for row in incoming.select(bucket).distinct().collect()]
        current = self._read([folders[b] for b in touched if b in folders])
        merged = aggregate_stats(current.unionByName(incoming, allowMissingColumns=True))
        version = f"{self.root}/versions/{len(done):06d}-{batch}-{uuid.uuid4().hex[:8]}"
        merged.select("*", bucket).repartition("bucket").write.partitionBy("bucket").parquet(version)
        folders |= {b: f"{version}/bucket={b}" for b in touched}
        entry = self.spark.createDataFrame([(len(done), batch, buckets, folders)],
                                           "sequence int, batch long, buckets int, folders map<int, string>")
        entry.coalesce(1).write.mode("append").parquet(self.ledger_path)
        return True

    def features(self) -> DataFrame:
        """The customer-360 feature table of everything merged so far."""
        stats = self.stats()
        if stats is None:
            raise ValueError(f"no batch merged into {self.root}")
        return features_from_stats(stats)
