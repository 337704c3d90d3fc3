"""Keep the customer-360 table current while the four logs arrive as streams.

The logs are read as append-only file streams with declared schemas.  Every
row becomes its contribution to the per-borrower statistics (counts, sums,
maxima), and the four streams are unioned.  Each micro-batch is merged into
the stored table of :mod:`duesight.plans.upsert` under its batch id, so it
writes only the buckets of borrowers it touches, and one replayed after a
restart changes nothing.

No watermark is set: late rows (event time before rows already processed)
count like any other, and the stream itself keeps no state.  Rates, averages
and recency are derived when the table is read, so they reach their batch
values once all rows have arrived.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duesight.operators.stats import (
    aggregate_stats, call_contribution, sms_contribution, whatsapp_contribution,
)
from duesight.plans.upsert import FeatureStore
from duesight.session import work_path
from duesight.sources.files import Files
from duesight.sources.schemas import SCHEMAS
from duesight.sources.tables import conform

STREAM_LOGS = ("whatsapp_activity", "ai_sms_callback", "call_placed", "teleco_callback")

# A batch of old logs touches nearly every borrower and so writes the whole table anew.  With a fixed number
# of batches the work grows with the logs; with batches of a fixed size it would grow with their square.
BACKLOG_BATCHES = 4


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob."""
    if os.path.isfile(path) and not any(ch in path for ch in "*?["):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def log_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """An append-only stream of one log's files, oldest first, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return conform(reader.parquet(stream_path(path)), name)


def contribution_stream(streams: dict[str, DataFrame]) -> DataFrame:
    makers = {
        "whatsapp_activity": whatsapp_contribution,
        "ai_sms_callback": sms_contribution,
        "call_placed": lambda d: call_contribution(d, "cp"),
        "teleco_callback": lambda d: call_contribution(d, "cb"),
    }
    parts = [makers[name](df) for name, df in streams.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def files_a_batch(spark: SparkSession, paths: list[str]) -> int:
    """How many files of each log to take at once, so that ``BACKLOG_BATCHES`` batches read all that is there."""
    most = max(len(Files(spark).stamps(path)) for path in paths)
    return max(1, -(-most // BACKLOG_BATCHES))


class StreamingFeatureTable:
    """A stored customer-360 table that follows the log streams."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.checkpoint = f"{root.rstrip('/')}/checkpoint"
        self.store = FeatureStore(spark, f"{root.rstrip('/')}/table")

    def _merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.store.merge(batch_id, aggregate_stats(batch))

    def start(self, sources: dict[str, str], max_files: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        """Start the stream over the log folders in ``sources`` (log name -> folder)."""
        streams = {name: log_stream(self.spark, path, name, max_files)
                   for name, path in sources.items()}
        writer = (contribution_stream(streams).writeStream
                  .option("checkpointLocation", self.checkpoint)
                  .foreachBatch(self._merge_batch))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def stats(self) -> DataFrame | None:
        return self.store.stats()

    def features(self) -> DataFrame:
        return self.store.features()


def customer_360_stream(spark: SparkSession, root: str, out_root: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Run the stream over the four log tables under ``root`` to the end; return the table.

    A batch takes ``max_files`` files of each log, by default more the longer the logs are.
    """
    target = out_root or work_path(spark, "streams", f"customer_360-{uuid.uuid4().hex[:8]}")
    table = StreamingFeatureTable(spark, target)
    sources = {name: os.path.join(root, f"{name}.parquet") for name in STREAM_LOGS}
    query = table.start(sources, max_files=max_files or files_a_batch(spark, list(sources.values())))
    query.awaitTermination()
    return table.features()
