"""Benchmark passages in training texts, found with a suffix automaton of the benchmark items.

The automaton holds every run of words of every item.  A text is streamed through it word by
word while the length of the longest run that ends at the current word is tracked.  Where that
length reaches the window, the window's words are hit.  An item shorter than the window has to
occur whole.  Words outside the items' vocabulary reset the automaton, so only stretches of known
words that are long enough for a hit are streamed; the rest is passed over by array operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duesight.llm.arrow_text import LETTERS_DIGITS, Words, pieces
from duesight.llm.tables import read
from duesight.session import ship_package

# Words of items in one automaton; more items are spread over several, applied one after the other.
WORDS_PER_AUTOMATON = 500_000


class SuffixAutomaton:
    """All runs of words of a set of items; words are 64-bit hashes."""

    def __init__(self, items: Iterable[tuple[str | None, np.ndarray]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[tuple[int, str | None, int]] = []
        words: set[int] = set()
        self.shortest = window
        for item, sequence in items:
            sequence, state = sequence.tolist(), 0
            words.update(sequence)
            if sequence:
                self.shortest = min(self.shortest, len(sequence))
            for count, word in enumerate(sequence, 1):
                state = self._extend(state, word)
                if count >= window or count == len(sequence):
                    ends.append((state, item, min(count, window)))
        self.vocabulary = np.array(sorted(words), dtype=np.uint64)
        # state: items with a window that is a suffix of the state's runs, by the window's length
        self.items: dict[int, dict[int, set[str | None]]] = {}
        for state, item, size in ends:
            while state > 0 and self.length[state] >= size:
                at = self.items.setdefault(state, {}).setdefault(size, set())
                if item in at:
                    break
                at.add(item)
                state = self.link[state]
        # Runs that go on past a short item end with it too.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            for size, found in self.items.get(self.link[state], {}).items():
                if size < window:
                    self.items.setdefault(state, {}).setdefault(size, set()).update(found)

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the run of state ``last``; the state of the longer run."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        else:
            self.link[new] = 0
        return new

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter runs of state ``known`` a state of their own."""
        short = self._state(self.length[last] + 1, dict(self.next[known]))
        self.link[short], self.link[known] = self.link[known], short
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, set[str | None]]]:
        """(first word, past the last word, items) of every window that occurs in ``words``."""
        state, length = 0, 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            if length < self.shortest:
                continue
            at = state
            while self.length[self.link[at]] >= self.window:  # the state of the last ``window`` words
                at = self.link[at]
            for size, found in self.items.get(at, {}).items():
                if size <= length:
                    yield end - size, end, found

    def find(self, hashes: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, int, int, set[str | None]]]:
        """``hits`` in many texts at once, by word number in ``hashes``, led by the text's number."""
        if not len(self.vocabulary) or not len(hashes):
            return
        at = np.searchsorted(self.vocabulary, hashes)
        known = self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == hashes
        change = np.flatnonzero(np.append(True, (known[1:] != known[:-1]) | (text_of[1:] != text_of[:-1])))
        size = np.diff(np.append(change, len(known)))
        for run in np.flatnonzero(known[change] & (size >= self.shortest)):
            first = int(change[run])
            for start, end, items in self.hits(hashes[first:first + size[run]].tolist()):
                yield int(text_of[first]), first + start, first + end, items


def _mark_batches(batches: Iterator[pa.RecordBatch], automaton: Broadcast[SuffixAutomaton]) -> Iterator[pa.RecordBatch]:
    """Add the finds of one automaton to hit spans and items; large batches are worked through in slices."""
    for batch in batches:
        for at, rows, data, offsets in pieces(batch["text"]):
            part = batch.slice(at, rows)
            spans, items = part["spans"].to_pylist(), part["items"].to_pylist()
            words = Words(data, offsets, LETTERS_DIGITS)
            for text, start, end, found in automaton.value.find(words.hashes(), words.text_of()):
                own = spans[text]
                start, end = start - int(words.first[text]), end - int(words.first[text])
                if own and own[-1]["first"] <= start <= own[-1]["last"] + 1:
                    own[-1]["last"] = max(own[-1]["last"], end - 1)
                else:
                    own.append({"first": start, "last": end - 1})
                items[text] = (found - {None}).union(items[text])
            columns = dict(zip(part.schema.names, part.columns))
            columns["spans"] = pa.array(spans, columns["spans"].type)
            columns["items"] = pa.array([sorted(x) for x in items], columns["items"].type)
            columns["words"] = pa.array(words.count, pa.int64())
            yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])


def _merged(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Spans in order without overlaps, as (first word, past the last word)."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], last + 1))
        else:
            merged.append((first, last + 1))
    return merged


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count hit words and take them out of the texts; slices of a batch without any pass as they are."""
    for batch in batches:
        for at, rows, data, offsets in pieces(batch["text"]):
            part = batch.slice(at, rows)
            columns, all_spans = dict(zip(part.schema.names, part.columns)), part["spans"].to_pylist()
            if any(all_spans):
                texts, hit = columns["text"].to_pylist(), np.zeros(rows, dtype=np.int64)
                for i, spans in enumerate(all_spans):
                    if not spans:
                        continue
                    text = data[offsets[i]:offsets[i + 1]]
                    words, kept, at = Words(text, np.array([0, len(text)]), LETTERS_DIGITS), [], 0
                    for first, last in _merged(spans):
                        hit[i] += last - first
                        kept.append(text[at:words.start[first]].tobytes())
                        at = int(words.end[last - 1])
                    texts[i] = b"".join([*kept, text[at:].tobytes()]).decode()
                columns["hit"], columns["text"] = pa.array(hit), pa.array(texts, columns["text"].type)
            yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])


def _automata(items: DataFrame, item_column: str, text_column: str, window: int) -> Iterator[SuffixAutomaton]:
    """Automata of bounded size that together hold all items."""
    items = items.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).cast("string").alias("text")
                         ).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") / 4)).first()[0] or 0
    parts = int(size // WORDS_PER_AUTOMATON) + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).distinct().toArrow()
        sequences = []
        for first, count, data, offsets in pieces(rows.column("text")):
            words = Words(data, offsets, LETTERS_DIGITS)
            split = np.split(words.hashes(), words.first[1:-1])
            sequences += zip(rows.column("item")[first:first + count].to_pylist(), split)
        yield SuffixAutomaton(sequences, window)


def find_overlaps(docs: DataFrame, items: DataFrame, window: int, text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``docs`` with n_words, n_hit and item_ids added, and hit words taken out of ``text_column``.

    A word is hit if it lies in an occurrence of ``window`` consecutive words of an item, or of a
    whole shorter item.  ``item_ids`` are the items that occur, as sorted strings; an item without an id
    is hit and cut like the others, but has no place there.  Words are runs
    of letters and digits, ASCII capitals count as lower case, and null texts have no words.
    Texts without a hit stay as they are.  Columns of the added names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    added = ("n_words", "n_hit", "item_ids")
    kept = [c for c in docs.columns if c not in added]
    own = [F.col(f"`{c}`").alias("text" if c == text_column else f"own{i}") for i, c in enumerate(kept)]
    row = docs.select(*own, F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("hit"),
                      F.array().cast("array<struct<first: bigint, last: bigint>>").alias("spans"),
                      F.array().cast("array<string>").alias("items")).withColumn("text", F.col("text").cast("string"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in row.schema])
    for automaton in _automata(items, item_column, item_text_column, window):
        row = row.mapInArrow(partial(_mark_batches, automaton=spark.sparkContext.broadcast(automaton)), schema)
    row = row.mapInArrow(_cut_batches, schema)
    return row.select(*[F.col(a).alias(b) for a, b in zip(row.columns, kept)], F.col("words").alias("n_words"),
                      F.col("hit").alias("n_hit"), F.col("items").alias("item_ids"))


def decontaminate(docs: DataFrame, items: DataFrame, window: int, max_share: float, **columns: str) -> DataFrame:
    """``docs`` without benchmark passages: hit words are cut out, and documents of which they make
    up more than ``max_share`` are left out."""
    found = find_overlaps(docs, items, window, **columns)
    return found.where(F.col("n_hit") <= max_share * F.col("n_words")).select(*docs.columns)


def document_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each of ``documents`` that lie in runs of 10 words of ``benchmark`` items."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_overlaps(docs, read(spark, sf_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
