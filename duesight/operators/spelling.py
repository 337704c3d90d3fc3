"""Keywords in free text, also where the words are misspelled or accented.

Two words that are one typing error apart share a form with at most one letter left out of each.
These forms are an index: the few forms of the keywords are joined to those of the words that occur,
and only the pairs that meet are compared letter by letter.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.operators.stats import KEY

# For each flag, the keyword that counts anywhere in a text, then its other forms.
REMARK_WORDS = {
    "promise": ("promise", "promises", "promised"),
    "paid": ("paid",),
    "refuse": ("refuse", "refuses", "refused"),
    "shift": ("shift", "shifts", "shifted"),
    "dispute": ("dispute", "disputes", "disputed"),
}

# Shorter keywords are too close to other words to allow for an error.
SHORTEST = 5


def _accents() -> tuple[str, str]:
    """All lower-case letters that carry accents, and the same letters without."""
    bare = {}
    for char in map(chr, range(0x80, 0x20000)):
        letters = [c for c in unicodedata.normalize("NFD", char) if not unicodedata.category(c).startswith("M")]
        if len(letters) == 1 and letters[0] != char:
            bare[char] = letters[0]
    return "".join(bare), "".join(bare.values())


_ACCENTED, _BARE = _accents()


def plain_text(text: Column) -> Column:
    """Lower case without accents."""
    return F.regexp_replace(F.translate(F.lower(text), _ACCENTED, _BARE), r"\p{M}", "")


def forms(word: str) -> set[str]:
    """A word, and the word with any one letter left out."""
    return {word, *(word[:i] + word[i + 1:] for i in range(len(word)))}


def _forms(word: Column) -> Column:
    left_out = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.array_append(left_out, word))


def swapped(word: str) -> list[str]:
    """The word with any two neighbouring letters swapped."""
    return [word[:i] + word[i + 1] + word[i] + word[i + 2:] for i in range(len(word) - 1)]


def misspelled_flags(rows: DataFrame, text: str, keywords: dict[str, tuple[str, ...]] = REMARK_WORDS,
                     prefix: str = "remark_") -> DataFrame:
    """Per lead_code, 1 for each flag that any text mentions, else 0.

    A text mentions a flag if it contains the flag's first keyword, or a word at most one typing error
    (a letter added, left out or replaced, or two neighbours swapped) from a keyword of ``SHORTEST``
    letters or more.  Case and accents don't matter, and a null text mentions nothing.
    """
    spark = rows.sparkSession
    texts = rows.where(F.col(KEY).isNotNull()).select(KEY, plain_text(F.col(text)).alias("text"))
    index = [(form, word, flag, swapped(word)) for flag, words in keywords.items() for word in words if len(word) >= SHORTEST
             for form in sorted(forms(word))]
    index = spark.createDataFrame(index, "form string, keyword string, flag string, swapped array<string>")

    longest = max((len(w) for words in keywords.values() for w in words), default=0)
    words = texts.select(KEY, F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
    words = words.where(F.length("word").between(SHORTEST - 1, longest + 1)).distinct()
    near = (words.select("word").distinct().select("word", F.explode(_forms(F.col("word"))).alias("form"))
            .join(F.broadcast(index), "form")  # a few forms for each keyword
            .where((F.levenshtein("word", "keyword") <= 1) | F.array_contains("swapped", F.col("word")))
            .groupBy("word").agg(F.collect_set("flag").alias("flags")))
    found = words.join(near, "word").select(KEY, *[F.array_contains("flags", f).cast("int").alias(f) for f in keywords])
    whole = texts.select(KEY, *[F.coalesce(F.contains("text", F.lit(own[0])).cast("int"), F.lit(0)).alias(f) for f, own in keywords.items()])
    return whole.unionByName(found).groupBy(KEY).agg(*[F.max(f).alias(f"{prefix}{f}") for f in keywords])
