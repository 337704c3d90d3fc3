"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is 64 bits: bit i is set if it is set in more than half of the hashes of the
text's word shingles.  Two documents are linked if their fingerprints differ in at most
``max_bits`` bits, and groups are the connected components of those links.

Candidates come from pigeonring filtering.  The bits form a ring of ``max_bits`` + 1
segments.  If two fingerprints differ in at most ``max_bits`` bits, then from some segment on
every chain of consecutive segments stays within its share of the budget: no difference in the
first segment, at most one in the first two, at most two in the first three, and so on.  The
first two conditions are turned into exact keys (the first segment, and the second with one bit
left out), so that Spark can bring candidates together with one shuffle; the longer chains are
tested before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.llm.arrow_text import lower_ascii
from duesight.llm.components import components
from duesight.llm.staging import Stage
from duesight.llm.tables import read
from duesight.session import ship_package

BITS = 64
SEED = 42
_LOWER = bytes(lower_ascii(np.arange(256, dtype=np.uint8)))
_SMALL_RUN = 8
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text; 0 if it has no words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), _BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + _BLOCK], ends[at:at + _BLOCK])],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(batch.num_columns - 1).cast(pa.binary())
        prints = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts),
                             dtype=np.uint64, count=len(texts)).view(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints)],
                                         names=[*batch.schema.names[:-1], "fingerprint"])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint is a signed 64-bit number."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_column), F.col(text_column).cast("string"))
    schema = f"`{id_column}` {docs.schema[0].dataType.simpleString()}, fingerprint bigint"
    return docs.mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words), schema)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, past the last bit) of each segment of the ring."""
    edges = [round(i * BITS / (max_bits + 1)) for i in range(max_bits + 2)]
    return list(zip(edges[:-1], edges[1:]))


def _mask(*spans: tuple[int, int]) -> int:
    return sum(((1 << (b - a)) - 1) << a for a, b in spans)


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _keys(max_bits: int) -> list[tuple[int, int]]:
    """(starting segment, mask of the bits that must be equal) of every key."""
    ring = _segments(max_bits)
    if len(ring) == 1:
        return [(0, _mask(ring[0]))]
    return [(i, _mask(first) | _mask(second) & ~(1 << bit))
            for i, first in enumerate(ring) for second in [ring[(i + 1) % len(ring)]]
            for bit in range(*second)]


def _chain_masks(max_bits: int) -> np.ndarray:
    """[starting segment, chain length - 1]: the bits of that chain of segments."""
    ring = _segments(max_bits)
    return np.array([[_mask(*(ring[(i + j) % len(ring)] for j in range(length)))
                      for length in range(1, len(ring) + 1)] for i in range(len(ring))], dtype=np.uint64)


def _linked(a: np.ndarray, b: np.ndarray, start: np.ndarray, chains: np.ndarray) -> np.ndarray:
    """Which pairs stay within the budget of every chain from ``start``, the whole ring last."""
    within = np.ones(len(a), dtype=bool)
    differ = a ^ b
    for extra in range(min(2, chains.shape[1] - 1), chains.shape[1]):
        within &= np.bitwise_count(differ & chains[start, extra]) <= extra
    return within


def spanning_links(points: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that hold together what all links among ``points`` hold together.

    Points near a pivot are linked to it and need no comparison among themselves, so many near
    copies cost about one comparison each.  Two such balls are compared only if their pivots are
    near enough for a link, and only until one is found.
    """
    links, balls, group = [], [], []

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    while len(points):
        pivot = points[0]
        near = np.bitwise_count(points ^ pivot) <= max_bits
        balls.append(points[near])
        links += [(int(pivot), int(x)) for x in points[near][1:]]
        points = points[~near]
    pivots = np.array([ball[0] for ball in balls], dtype=np.uint64)
    for i, ball in enumerate(balls):
        group.append(i)
        for j in np.flatnonzero(np.bitwise_count(pivots[:i] ^ pivots[i]) <= 3 * max_bits):
            if top(i) == top(j):
                continue
            small, large = sorted((ball, balls[j]), key=len)
            for x in small:
                found = np.flatnonzero(np.bitwise_count(large ^ x) <= max_bits)
                if len(found):
                    links.append((int(x), int(large[found[0]])))
                    group[top(i)] = top(j)
                    break
    return links


def _link_batches(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows of one key; rows come sorted by key."""
    chains = _chain_masks(max_bits)

    def links(key: np.ndarray, start: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        length = np.diff(np.append(first, len(key)))
        size = np.repeat(length, length)
        a, b = [], []
        for step in range(1, _SMALL_RUN):
            i = np.flatnonzero((key[step:] == key[:-step]) & (size[step:] <= _SMALL_RUN))
            i = i[_linked(value[i], value[i + step], start[i], chains)]
            a.append(value[i])
            b.append(value[i + step])
        for i in np.flatnonzero(length > _SMALL_RUN):
            pairs = np.array(spanning_links(np.unique(value[first[i]:first[i] + length[i]]), max_bits),
                             dtype=np.uint64).reshape(-1, 2)
            a.append(pairs[:, 0])
            b.append(pairs[:, 1])
        pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, k].view(np.int64)) for k in (0, 1)], names=["a", "b"])

    kept = None
    for batch in batches:
        rows = [batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(np.int64),
                batch.column(2).to_numpy().view(np.uint64)]
        if kept is not None:
            rows = [np.concatenate(x) for x in zip(kept, rows)]
        if not len(rows[0]):
            continue
        cut = int(np.searchsorted(rows[0], rows[0][-1]))  # the last key may go on in the next batch
        kept = [x[cut:] for x in rows]
        if cut:
            yield links(*(x[:cut] for x in rows))
    if kept is not None and len(kept[0]):
        yield links(*kept)


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own included.  A null
    or wordless text has fingerprint 0 and is linked like any other.  Repeated rows each get a
    row.  Rows without an id get the smallest id of their group, or null if it has none.
    """
    stage = Stage(docs.sparkSession)
    prints = stage.table(fingerprints(docs, shingle_words, id_column, text_column))
    distinct = prints.groupBy("fingerprint").agg(F.min(id_column).alias("least_id"))
    keys = [F.struct(F.hash(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))).alias("key"),
                     F.lit(start).cast("byte").alias("start")) for n, (start, mask) in enumerate(_keys(max_bits))]
    links = (distinct.select(F.explode(F.array(*keys)).alias("k"), "fingerprint")
             .select("k.key", "k.start", "fingerprint")
             .repartition("key").sortWithinPartitions("key", "start", "fingerprint")
             .mapInArrow(partial(_link_batches, max_bits=max_bits), "a bigint, b bigint"))
    roots = components(stage, links)
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(id_column, "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: shingles of 4 words, at most 4 differing bits."""
    found = near_duplicates(read(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
