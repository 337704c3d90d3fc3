"""Exact token counts of every prefix of a text, for byte-pair models of SentencePiece.

The last token of a prefix decides its count: it is one more than the count of the prefix
without that token.  Of the vocabulary's pieces that end a prefix exactly one can be its last
token: the one that, put after the last token of the shorter prefix, is left standing when the
two are encoded together.  So one pass over a text gives the count at every position, and
questions about limits and truncation need no further encoding.

No piece goes on past the end of a word, so counts add up over words: a text's count at the end
of each word is the count at the end of the word before plus the word's own, which is kept for
words that repeat.  A word's own count is the last of its prefix counts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.llm.tables import read
from duesight.session import ship_package

SPACE = "▁"
# No piece holds a line feed, so nothing merges over it.
_WALL = "\n"
_KEPT_WORDS = 400_000
_KEPT_PAIRS = 1_000_000


class _WordCounts(dict):
    """Tokens of each word, worked out when first asked for."""

    def __init__(self, table: Callable[[str], list[int]]):
        super().__init__()
        self._table = table

    def __missing__(self, word: str) -> int:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        self[word] = count = self._table(SPACE + word)[-1]
        return count


class PrefixCounter:
    """Token counts of texts and their prefixes as the model's library gives them."""

    def __init__(self, model_file: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self._model.get_piece_size())
        self._pieces = {self._model.id_to_piece(i) for i in ids if not (
            self._model.is_byte(i) or self._model.is_control(i) or self._model.is_unknown(i)
            or self._model.is_unused(i))}
        if any(re.search(f"[^{SPACE}]{SPACE}|{_WALL}", piece) for piece in self._pieces):
            raise ValueError("pieces of this model go on past the end of a word")
        self._longest = max(map(len, self._pieces))
        self._stands: dict[tuple[str, str], bool] = {}
        self._words = _WordCounts(self.word_table)

    def _left_standing(self, before: str, piece: str) -> bool:
        """Whether ``before`` and ``piece`` stay two tokens when encoded together."""
        known = self._stands.get((before, piece))
        if known is None:
            if len(self._stands) >= _KEPT_PAIRS:
                self._stands.clear()
            tokens = self._model.encode(_WALL + before + piece, out_type=str)[2:]
            known = self._stands[before, piece] = tokens == ([before, piece] if before else [piece])
        return known

    def word_table(self, word: str) -> list[int]:
        """Token counts of the prefixes of a word, its leading spaces included, from length 0 on."""
        counts, last = [0], [""]
        for end in range(1, len(word) + 1):
            for start in range(end - 1, max(-1, end - 1 - self._longest), -1):
                piece = word[start:end]
                if piece in self._pieces and self._left_standing(last[start], piece):
                    counts.append(counts[start] + 1)
                    last.append(piece)
                    break
            else:  # a character outside the vocabulary is one token for each byte, and merges with nothing
                counts.append(counts[end - 1] + len(word[end - 1].encode("utf-8", "surrogatepass")))
                last.append("")
        return counts

    @staticmethod
    def _split(text: str) -> list[str]:
        """Words without the space before them; the model puts one before the first."""
        text = text.replace(SPACE, " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return [run[1:].replace(" ", SPACE) for run in re.findall(" +[^ ]*", " " + text)]
        return text.split(" ")

    def count(self, text: str) -> int:
        return sum(map(self._words.__getitem__, self._split(text))) if text else 0

    def table(self, text: str) -> np.ndarray:
        """Token counts of the first 0, 1, 2, ... characters of ``text``."""
        counts, total = [0], 0
        for word in self._split(text) if text else []:
            table = self.word_table(SPACE + word)
            counts += [total + n for n in table[1:]]
            total += table[-1]
        return np.array([0, *counts[2:]], dtype=np.int32)

    def fitting(self, text: str, limit: int) -> int:
        """Characters of the longest prefix of ``text`` that has at most ``limit`` tokens."""
        words = self._split(text) if text else []
        at, total = -1, 0  # the space before the first word isn't a character of the text
        for word, upto in zip(words, accumulate(map(self._words.__getitem__, words))):
            if upto > limit:
                table = self.word_table(SPACE + word)
                return max(0, at + max(i for i, n in enumerate(table) if total + n <= limit))
            at, total = at + 1 + len(word), upto
        return len(text)


@lru_cache(maxsize=2)
def _counter(model_file: str) -> PrefixCounter:
    return PrefixCounter(model_file)


def _count_batches(batches: Iterator[pa.RecordBatch], model_file: str, limit: int) -> Iterator[pa.RecordBatch]:
    counter = _counter(model_file)
    for batch in batches:
        tokens, fitting = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            tokens.append(counter.count(text))
            fitting.append(len(text) if tokens[-1] <= limit else counter.fitting(text, limit))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(tokens, pa.int64()), pa.array(fitting, pa.int64())],
            names=[batch.schema.names[0], "n_bytes", "n_tokens", "n_chars_within"])


def token_counts(docs: DataFrame, model_file: str, limit: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, n_chars_within) of every row.

    ``n_chars_within`` is the length of the longest prefix with at most ``limit`` tokens, which
    is where to cut a text that is too long.  A null text counts as empty.  Every worker reads
    ``model_file`` at that path.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    schema = f"`{id_column}` {docs.schema[0].dataType.simpleString()}, n_bytes bigint, n_tokens bigint, n_chars_within bigint"
    return docs.mapInArrow(partial(_count_batches, model_file=model_file, limit=limit), schema)


def prefix_tables(docs: DataFrame, model_file: str, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(id, prefix_tokens): the token counts of the first 0, 1, 2, ... characters of every text."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_column), F.col(text_column).cast("string"))

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for batch in batches:
            for i, value in enumerate(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:i + 1], pa.array([counter.table(value.as_py() or "")], pa.list_(pa.int32()))],
                    names=[batch.schema.names[0], "prefix_tokens"])

    return docs.mapInArrow(tables, f"`{id_column}` {docs.schema[0].dataType.simpleString()}, prefix_tokens array<int>")


def document_token_counts(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts of ``documents``, and whether a text goes over 4,096 tokens.

    ``model_file`` is piece_bpe_32k.model of the folder in TOKENIZER_DIR unless given.
    """
    limit = 4096
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts(read(spark, sf_dir, "documents"), model_file, limit)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "n_chars_within")
