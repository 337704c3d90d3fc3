import os
import random

import pytest
import sentencepiece

from duesight.llm.token_counts import PrefixCounter, prefix_tables, token_counts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")


def test_every_prefix_as_the_library_counts_it():
    library, counter, r = sentencepiece.SentencePieceProcessor(model_file=MODEL), PrefixCounter(MODEL), random.Random(1)
    for _ in range(300):
        text = "".join(r.choice("ab e▁  \n\t<s>/éß中①0x9.,!THEth　ing\U0001f600\x00") for _ in range(r.randint(0, 25)))
        want = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        assert counter.table(text).tolist() == want and counter.count(text) == want[-1]
        for limit in (0, 1, 5):
            assert counter.fitting(text, limit) == max(i for i, n in enumerate(want) if n <= limit)


def test_counts_are_the_last_of_the_prefix_counts(monkeypatch):
    counter, asked = PrefixCounter(MODEL), []
    table = counter.word_table
    monkeypatch.setattr(counter._words, "_table", lambda word: asked.append(word) or table(word))
    assert counter.count("one more one") == counter.table("one more one")[-1]
    assert asked == ["▁one", "▁more"]


def test_counts_of_odd_documents(spark, odd_docs, odd_texts):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = token_counts(odd_docs, MODEL, 100).collect()
    want = sorted((str(i), len((t or "").encode()), len(library.encode(t or ""))) for i, t in odd_texts)
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in rows) == want
    assert token_counts(odd_docs.limit(0), MODEL, 100).count() == 0
    table = prefix_tables(odd_docs.where("doc_id = 4"), MODEL).first()["prefix_tokens"]
    assert table == [len(library.encode("one"[:i])) for i in range(4)]
