"""Log-probabilities of texts under a bigram model of the corpus, by deleted interpolation.

The probability of a token is a mixture of its share after the token before it, its share of all
tokens, and an equal share for every known token and one unknown.  The mixture weights depend on
how often the token before was seen.  They are learned by expectation-maximisation on documents that
are deleted from the counts, and counted again afterwards.

Counts are never held whole.  Documents are packed into batches.  Each batch sends its distinct
tokens and pairs with their counts to shards by hash, and a shard sends back to each batch the
totals of just what that batch asked for.  So a frequent word reaches a shard once per batch, not
once per occurrence, and tables grow with the text.  Tokens are told apart by 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.llm.arrow_text import NOT_SPACE, Words, mix, pieces
from duesight.llm.staging import Stage
from duesight.llm.tables import read
from duesight.session import ship_package

PACK_BYTES = 4 << 20  # text of one batch; one longer document is a batch of its own
SHARD_BYTES = 16 << 20  # text whose counts make up one shard
TUNING_SHARE = 20  # one training document in so many is deleted from the counts to learn the weights
COUNTED, TUNING, UNSEEN = range(3)

_PACK = "batch long, part int, bytes long, ids array<string>, texts array<string>"
_END = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of the same part in batches of about ``PACK_BYTES``."""
    waiting, sizes, count = [[] for _ in range(3)], [0] * 3, TaskContext.get().partitionId() << 32

    def packed(part: int) -> pa.RecordBatch:
        nonlocal count
        rows = pa.Table.from_batches(waiting[part])
        lists = [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), pa.concat_arrays(rows[c].chunks)) for c in ("id", "text")]
        out = pa.RecordBatch.from_arrays([pa.array([count]), pa.array([part], pa.int32()), pa.array([sizes[part]]), *lists],
                                         names=["batch", "part", "bytes", "ids", "texts"])
        waiting[part], sizes[part], count = [], 0, count + 1
        return out

    for batch in batches:
        ends, first = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)), 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + PACK_BYTES // 8, side="right")))
            rows, first = batch.slice(first, last - first), last
            for part in range(3):
                own = rows.filter(pc.equal(rows["part"], part))
                if len(own):
                    waiting[part].append(own)
                    sizes[part] += pc.sum(pc.binary_length(own["text"])).as_py()
                if sizes[part] >= PACK_BYTES:
                    yield packed(part)
    for part in range(3):
        if waiting[part]:
            yield packed(part)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens and of all pairs with the token before, and the number of tokens of each text.

    Every text ends in an end token, which is also what stands before its first token.
    """
    found, counts = [], []
    for _, rows, data, offsets in pieces(texts):
        words = Words(data, offsets, NOT_SPACE)
        tokens = np.full(len(words.start) + rows, _END)
        tokens[np.arange(len(words.start)) + words.text_of()] = words.hashes()
        found.append(tokens)
        counts.append(words.count + 1)
    tokens = np.concatenate(found) | _ONE
    before = np.append(_END | _ONE, tokens[:-1])
    return tokens, mix(before * np.uint64(0xC2B2AE3D27D4EB4F) + tokens) & ~_ONE, np.concatenate(counts)


def _shards(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each shard starts in the sorted ``keys``, and their end."""
    starts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.empty(0, np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, starts), [len(keys)]])


def _ask_batches(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The distinct tokens and pairs of each batch with their counts, a row for each shard."""
    for packs in batches:
        for row in range(len(packs)):
            tokens, pairs, _ = _tokens(packs["texts"][row].values)
            keys, counts = np.unique(np.concatenate([tokens, pairs]), return_counts=True)
            at, shards = _shards(keys, bits).astype(np.int32), 1 << bits
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(shards, dtype=np.int32)), packs["batch"].take(pa.array([row] * shards)),
                packs["part"].take(pa.array([row] * shards)), pa.ListArray.from_arrays(at, pa.array(keys.view(np.int64))),
                pa.ListArray.from_arrays(at, pa.array(counts.astype(np.int32)))], names=["shard", "batch", "part", "keys", "counts"])


_ANSWER = "batch long, shard int, totals array<long>, kept array<long>, tokens long, distinct long, kept_tokens long"


def _answer(asked: pa.Table) -> pa.Table:
    """The totals of a shard, given back to each batch for the keys it asked for.

    ``totals`` counts all training documents; ``kept``, for the batches that learn the weights, leaves theirs out.
    """
    asked = asked.combine_chunks()
    lists, part = asked["keys"].combine_chunks(), asked["part"].to_numpy()
    lengths = lists.value_lengths().to_numpy()
    keys, place = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
    counts, of = asked["counts"].combine_chunks().flatten().to_numpy(), np.repeat(part, lengths)
    kept = np.bincount(place, np.where(of == COUNTED, counts, 0), len(keys)).astype(np.int64)
    totals = kept + np.bincount(place, np.where(of == TUNING, counts, 0), len(keys)).astype(np.int64)
    words, once = (keys & _ONE).astype(bool), np.arange(len(asked)) == 0
    ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
    tuning = np.where(part == TUNING, lengths, 0)
    return pa.table([
        asked["batch"], asked["shard"], pa.ListArray.from_arrays(ends, pa.array(totals[place])),
        pa.ListArray.from_arrays(np.append(0, np.cumsum(tuning)).astype(np.int32), pa.array(kept[place[of == TUNING]])),
        pa.array(once * totals[words].sum()), pa.array(once * np.count_nonzero(totals[words])), pa.array(once * kept[words].sum()),
    ], names=[c.split()[0] for c in _ANSWER.split(", ")])


def _looked_up(pack: pa.Table, answers: pa.Table, column: str) -> tuple[np.ndarray, ...]:
    """Counts of each token, of the one before it and of both together, and the tokens of each text."""
    tokens, pairs, lengths = _tokens(pack["texts"].combine_chunks().flatten())
    answers = answers.sort_by("shard")
    counts = pa.concat_arrays([c.flatten() for c in answers[column].chunks]).to_numpy()
    keys, place = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
    own, both = np.split(counts[place], 2)
    before = np.append(counts[np.searchsorted(keys, _END | _ONE)], own[:-1])
    return own, before, both, lengths


def _bucket(before: np.ndarray) -> np.ndarray:
    """Contexts seen 0, 1, 2 to 3, 4 to 7 ... times."""
    return np.frexp(before.astype(float))[1]


_STEPS = 4  # shares are rounded to this many steps for each factor of two while weights are learned
_CELL = "bucket int, pair int, single int, tokens long"


def _rounded(share: np.ndarray) -> np.ndarray:
    """The step of each share, 1 for a share of nothing."""
    return np.where(share > 0, np.rint(_STEPS * np.log2(np.where(share > 0, share, 1))), 1).astype(np.int64)


def _tuning_cells(pack: pa.Table, answers: pa.Table, kept_tokens: int) -> pa.Table:
    own, before, both, _ = _looked_up(pack, answers, "kept")
    cells = np.stack([_bucket(before), _rounded(both / np.maximum(before, 1)), _rounded(own / max(kept_tokens, 1))])
    cells, tokens = np.unique(cells, axis=1, return_counts=True)
    return pa.table([*[pa.array(c.astype(np.int32)) for c in cells], pa.array(tokens)], names=["bucket", "pair", "single", "tokens"])


def learn_weights(cells: np.ndarray, unknown: float, rounds: int = 50) -> np.ndarray:
    """Weights of pair, single and equal shares for each of 65 context buckets.

    ``cells`` has rows of bucket, step of the pair's share, step of the single share and tokens.  Each
    weight starts from one token of evidence, so none is 0.
    """
    weights = np.full((65, 3), 1 / 3)
    if not len(cells):
        return weights
    bucket, tokens = cells[:, 0], cells[:, 3]
    shares = [np.where(cells[:, i] > 0, 0, 2.0 ** (np.minimum(cells[:, i], 0) / _STEPS)) for i in (1, 2)]
    shares = np.stack([*shares, np.full(len(cells), unknown)], axis=1)
    for _ in range(rounds):
        parts = weights[bucket] * shares
        parts *= (tokens / parts.sum(axis=1))[:, None]
        weights = 1 + np.stack([np.bincount(bucket, parts[:, i], 65) for i in range(3)], axis=1)
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


_SCORE = "id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _scores(pack: pa.Table, answers: pa.Table, tokens: int, distinct: int, weights: np.ndarray) -> pa.Table:
    own, before, both, lengths = _looked_up(pack, answers, "totals")
    mixed = weights[_bucket(before)]
    score = np.log10(mixed[:, 0] * both / np.maximum(before, 1) + mixed[:, 1] * own / max(tokens, 1) + mixed[:, 2] / (distinct + 1))
    base = np.log10((own + 1) / (tokens + distinct + 1))
    starts, rows = np.append(0, np.cumsum(lengths)[:-1]), len(lengths)
    return pa.table([
        pack["ids"].combine_chunks().flatten(), pa.array(np.full(rows, pack["part"][0].as_py() == UNSEEN)), pa.array(lengths),
        pa.array(np.add.reduceat((own > 0).astype(np.int64), starts)), pa.array(np.full(rows, tokens)),
        pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(score, starts))],
        names=[c.split()[0] for c in _SCORE.split(", ")])


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log-probability of every text under a model of the texts for which ``learn`` is true.

    Tokens are runs of anything but ASCII white space, with ASCII capitals in lower case, and one end
    token after each text.  A null text is empty and a null ``learn`` false.  Rows without an id and
    repeated rows are scored like any other; further columns are ignored.

    Columns: the id, held_out (not learned from), n_tokens, n_known (tokens that training texts
    hold), train_tokens (all tokens of training texts), base_score (log10 probability by token
    counts, each plus one) and score (by the model).
    """
    spark = docs.sparkSession
    stage = Stage(spark)
    ship_package(spark)
    tuning = F.pmod(F.xxhash64(F.col(id_column), F.lit("tuning")), F.lit(TUNING_SHARE)) == 0
    part = F.when(~F.coalesce(learn, F.lit(False)), UNSEEN).when(tuning, TUNING).otherwise(COUNTED)
    rows = docs.select(F.col(id_column).cast("string").alias("id"), part.alias("part"),
                       F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    packs = stage.table(rows.mapInArrow(_pack_batches, _PACK), maxRecordsPerFile=8)

    size = packs.agg(F.sum("bytes")).first()[0] or 0
    bits = int(size // SHARD_BYTES).bit_length()
    asked = packs.mapInArrow(partial(_ask_batches, bits=bits), "shard int, batch long, part int, keys array<long>, counts array<int>")
    answers = stage.table(asked.groupBy("shard").applyInArrow(_answer, _ANSWER))
    tokens, distinct, kept = [x or 0 for x in answers.agg(F.sum("tokens"), F.sum("distinct"), F.sum("kept_tokens")).first()]

    tuned = packs.where(F.col("part") == TUNING).groupBy("batch").cogroup(
        answers.where("size(kept) > 0").select("batch", "shard", "kept").groupBy("batch"))
    cells = tuned.applyInArrow(partial(_tuning_cells, kept_tokens=kept), _CELL)
    cells = cells.groupBy("bucket", "pair", "single").agg(F.sum("tokens")).collect()  # bounded by the rounding
    weights = learn_weights(np.array(cells, dtype=np.int64).reshape(-1, 4), 1 / (distinct + 1))

    scores = packs.groupBy("batch").cogroup(answers.select("batch", "shard", "totals").groupBy("batch")).applyInArrow(
        partial(_scores, tokens=tokens, distinct=distinct, weights=weights), _SCORE)
    own_id = F.col("id").cast(docs.schema[id_column].dataType).alias(id_column)
    return scores.select(own_id, *[c for c in scores.columns if c != "id"])


def held_out_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all ``documents`` under a model of six sevenths of them, chosen by a hash of their ids."""
    docs = read(spark, sf_dir, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
