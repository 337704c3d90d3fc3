"""Misspelled keywords equal a plain edit-distance search."""

import random
import re
import unicodedata

from duesight.operators.spelling import REMARK_WORDS, misspelled_flags


def one_error(a, b):
    """Whether ``a`` is ``b`` or one typing error away."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    near = {b} | {b[:i] + b[i + 1:] for i in range(len(b))} | {b[:i] + b[i + 1:i + 2] + b[i:i + 1] + b[i + 2:] for i in range(len(b))}
    near |= {b[:i] + c + b[j:] for i in range(len(b) + 1) for j in (i, i + 1) for c in letters}
    return a in near


def expected(texts):
    flags = []
    for first, *others in REMARK_WORDS.values():
        found = 0
        for text in texts:
            plain = "".join(c for c in unicodedata.normalize("NFD", (text or "").lower()) if not unicodedata.combining(c))
            found |= first in plain or any(len(k) >= 5 and one_error(w, k) for w in re.findall("[a-z]+", plain) for k in (first, *others))
        flags.append(int(found))
    return flags


def test_equals_a_plain_search(spark):
    r, rows = random.Random(4), []
    words = [w for own in REMARK_WORDS.values() for w in own]
    for b in range(500):
        for _ in range(r.randint(1, 2)):
            word = list(r.choice(words))
            for _ in range(r.randint(0, 2)):
                i = r.randrange(len(word))
                word[i:i + r.randint(0, 2)] = r.choice([[], ["s"], ["é"], word[i:i + 2][::-1]])
                word = word or ["x"]
            text = r.choice(["", "Un", "naïve "]) + "".join(word) + r.choice(["", "!", "ly", "; ok"])
            rows.append((f"B{b}", r.choice([text, text.upper(), text.title()])))
    rows += [("none", None), ("none", ""), (None, "promise")]
    got = {x[0]: list(x)[1:] for x in misspelled_flags(spark.createDataFrame(rows, "lead_code string, remarks string"), "remarks").collect()}
    assert set(got) == {b for b, _ in rows if b}
    wrong = {b: (own, [t for k, t in rows if k == b]) for b, own in got.items() if own != expected([t for k, t in rows if k == b])}
    assert not wrong
