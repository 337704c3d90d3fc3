"""Passages that repeat across documents, by a sparse suffix array.

Of all suffixes of all texts only those are kept that start at a minimiser: the place with the
smallest hash of ``GRAM`` words among ``SPREAD`` neighbouring places.  Which places these are
depends on the words alone, so every long enough passage has the same ones wherever it stands.
The kept suffixes are sorted by a hash of their first words, and each is compared with the one
before it.  Equal neighbours are matches.  A match is extended to the left and right into every
passage of the asked length around it, and these are sorted and compared in the same way: of
three texts that agree at one place, any two may go on together where the third departs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duesight.llm.arrow_text import LETTERS_DIGITS, Words, pieces, window_extreme, windows
from duesight.llm.staging import Stage
from duesight.llm.tables import read
from duesight.session import ship_package

GRAM = 4
SPREAD = 20
_LAST = np.uint64(2**64 - 1)


def minimisers(words: Words, compared: int) -> tuple[np.ndarray, np.ndarray]:
    """Kept places, by word number, and a hash of the ``compared`` words from each on."""
    hashes = words.hashes()
    if not len(hashes):
        return np.empty(0, np.int64), hashes
    left = np.repeat(words.first[1:], words.count) - np.arange(len(hashes))  # words to the text's end
    gram = np.where(left >= GRAM, windows(hashes, GRAM), _LAST)
    smallest = np.where(left >= GRAM + SPREAD - 1, window_extreme(gram, SPREAD, np.minimum), np.uint64(0))
    kept = gram == np.roll(window_extreme(smallest, SPREAD, np.maximum), SPREAD - 1)
    places = np.flatnonzero(kept & (left >= compared))
    return places, windows(hashes, compared)[places]


def _suffix_batches(batches: Iterator[pa.RecordBatch], compared: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for first, rows, data, offsets in pieces(batch.column(1)):
            words = Words(data, offsets, LETTERS_DIGITS)
            places, start = minimisers(words, compared)
            text = np.searchsorted(words.first, places, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(start.view(np.int64)), pa.array(keys[first:first + rows][text]),
                 pa.array((places - words.first[text]).astype(np.int32))], names=["start", "key", "place"])


_MATCH = "start bigint, key bigint, place int, other_key bigint, other_place int, edge int"


def _neighbour_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that start like the one before, and the first (edge 1) and last (edge 2) of the partition."""
    names = [f.split()[0] for f in _MATCH.split(", ")]

    def rows(own: list[np.ndarray], other: list[np.ndarray], edge: int) -> pa.RecordBatch:
        start = own[0] if edge else np.zeros_like(own[0])  # only edges are compared again
        return pa.RecordBatch.from_arrays([pa.array(x) for x in [
            start, *own[1:], other[1], other[2], np.full(len(start), edge, dtype=np.int32)]], names=names)

    last = None
    for batch in batches:
        own = [batch.column(i).to_numpy() for i in range(3)]
        if not len(own[0]):
            continue
        if last is None:
            yield rows([x[:1] for x in own], [x[:1] for x in own], 1)
            last = [x[:0] for x in own]
        own = [np.concatenate(x) for x in zip(last, own)]
        repeated_row = (own[1][1:] == own[1][:-1]) & (own[2][1:] == own[2][:-1])
        same = np.flatnonzero((own[0][1:] == own[0][:-1]) & ~repeated_row) + 1
        yield rows([x[same] for x in own], [x[same - 1] for x in own], 0)
        last = [x[-1:] for x in own]
    if last is not None:
        yield rows(last, last, 2)


def _matches(stage: Stage, starts: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``columns`` of (key, place, other_key, other_place) of every row that starts like the one before it in order."""
    order = ["start", "key", "place"]
    found = stage.table(starts.repartitionByRange(*order).sortWithinPartitions(*order)
                        .mapInArrow(_neighbour_batches, _MATCH).select("start", "edge", *columns))
    # A partition's first row is compared with the last of the partition before: two rows each.
    edges = sorted(found.where("edge > 0").select(*order, "edge").collect())
    over = [(b[1], b[2], a[1], a[2]) for a, b in zip(edges, edges[1:])
            if a[3] == 2 and b[3] == 1 and a[0] == b[0] and a[1:3] != b[1:3]]
    between = stage._spark.createDataFrame(over, "key bigint, place int, other_key bigint, other_place int")
    return found.where("edge = 0").select(*columns).union(between.select(*columns))


def _passage_batches(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """A hash of every passage of ``min_words`` words that holds one of the text's matches."""
    for batch in batches:
        keys, matches = batch.column(0).to_numpy(), batch.column(2)
        for first, rows, data, offsets in pieces(batch.column(1)):
            words = Words(data, offsets, LETTERS_DIGITS)
            own = matches.slice(first, rows)
            text = np.repeat(np.arange(rows), own.value_lengths().to_numpy())
            # A passage holds a match that starts among its first SPREAD words.
            near = np.zeros(len(words.start), dtype=bool)
            near[words.first[text] + own.flatten().to_numpy()] = True
            near = window_extreme(near, SPREAD, np.maximum)
            left = np.repeat(words.first[1:], words.count) - np.arange(len(near))
            places = np.flatnonzero(near & (left >= min_words))
            text = np.searchsorted(words.first, places, side="right") - 1
            start = windows(words.hashes(), min_words)[places] if len(places) else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(start.view(np.int64)), pa.array(keys[first:first + rows][text]),
                 pa.array((places - words.first[text]).astype(np.int32))], names=["start", "key", "place"])


def _extended(stage: Stage, texts: DataFrame, matches: DataFrame, min_words: int) -> DataFrame:
    """(key, place) of every passage of ``min_words`` words around a match that also stands earlier in order."""
    both = matches.select("key", "place").union(matches.select("other_key", "other_place"))
    asked = both.groupBy("key").agg(F.collect_set("place").alias("places"))
    passages = texts.join(asked, "key").select("key", "text", "places").mapInArrow(
        partial(_passage_batches, min_words=min_words), "start bigint, key bigint, place int")
    return _matches(stage, passages, ("key", "place"))


def _merged(places: np.ndarray, size: int) -> list[tuple[int, int]]:
    """First word and past the last word of the runs that passages of ``size`` words make up."""
    places = np.unique(places)
    gaps = np.flatnonzero(np.diff(places) > size)
    return list(zip(places[np.append(0, gaps + 1)].tolist(), (places[np.append(gaps, -1)] + size).tolist()))


_SPANS = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())]))


def _cut_batches(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Take the passages that start at ``places`` out of the texts; large batches are worked through in slices."""
    for batch in batches:
        for at, rows, data, offsets in pieces(batch["text"]):
            columns = dict(zip(batch.schema.names, batch.slice(at, rows).columns))
            places, spans, words = columns.pop("places"), [None] * rows, Words(data, offsets, LETTERS_DIGITS)
            if places.null_count < rows:
                texts = columns["text"].to_pylist()
                for text in np.flatnonzero(places.is_valid().to_numpy(zero_copy_only=False)).tolist():
                    merged, kept, at = _merged(places[text].values.to_numpy(), min_words), [], int(offsets[text])
                    for start, end in merged:
                        kept.append(data[at:words.start[words.first[text] + start]].tobytes())
                        at = int(words.end[words.first[text] + end - 1])
                    texts[text] = b"".join([*kept, data[at:offsets[text + 1]].tobytes()]).decode()
                    spans[text] = [{"first": a, "last": b} for a, b in merged]
                columns["text"] = pa.array(texts, pa.string())
            found = pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(words.count), found],
                                             names=[*columns, "count", "spans"])


def cut_repeats(docs: DataFrame, min_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with passages of at least ``min_words`` words taken out that stand elsewhere too.

    One copy of each passage stays.  Adds n_words (before), repeats (first word and past the last
    word of each passage, null if there are none) and n_repeated (their words).  Words are runs of
    letters and digits, and ASCII capitals count as lower case.  Rows with the same id and text are
    one document: they all keep or lose the same words.  A null text stays null.  Columns of the
    added names are replaced.
    """
    if min_words < GRAM + 2 * SPREAD:
        raise ValueError(f"passages need at least {GRAM + 2 * SPREAD} words")
    compared = min_words - SPREAD + 1
    stage = Stage(docs.sparkSession)
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("n_words", "n_repeated", "repeats")]
    key = F.xxhash64(F.col(id_column), F.col(text_column)).alias("key")
    texts = docs.select(key, F.col(text_column).cast("string").alias("text"))

    suffixes = stage.table(texts.mapInArrow(partial(_suffix_batches, compared=compared),
                                            "start bigint, key bigint, place int"))
    matches = _matches(stage, suffixes, ("key", "place", "other_key", "other_place"))
    stage.drop(suffixes)
    repeated = _extended(stage, texts, matches, min_words)
    repeated = repeated.groupBy("key").agg(F.collect_list("place").alias("places"))

    own = ["text" if c == text_column else f"own{i}" for i, c in enumerate(kept)]
    rows = docs.select(key, *[F.col(f"`{c}`").alias(name) for c, name in zip(kept, own)]).join(repeated, "key", "left")
    rows = rows.select(*own, "places").withColumn("text", F.col("text").cast("string"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema[:-1]]
                          + [T.StructField("count", T.LongType()), T.StructField("spans", _SPANS)])
    cut = rows.mapInArrow(partial(_cut_batches, min_words=min_words), schema)
    return cut.select(*[F.col(a).alias(b) for a, b in zip(own, kept)], F.col("count").alias("n_words"), F.aggregate(
        "spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"]).alias("n_repeated"),
        F.col("spans").alias("repeats"))


MIN_WORDS = 50


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``documents`` without repeated passages of 50 words or more."""
    return cut_repeats(read(spark, sf_dir, "documents").select("doc_id", "text"), MIN_WORDS)
