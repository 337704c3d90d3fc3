"""Bottom-k sketches of texts, as column expressions.

A sketch holds the ``SIZE`` smallest hashes of a text's distinct word shingles.  Sketches of parts
merge into the sketch of the whole, and two sketches estimate how much their texts have in common.
All of a short text's hashes fit, and then the estimates are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 128
SHINGLE_WORDS = 5
HASH_BITS = 48


def sketch(text: Column, size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The smallest hashes of ``text``'s shingles, in ascending order.

    Words are what white space separates.  A text with fewer words than a shingle is one shingle;
    a null, empty or wordless text has an empty sketch.
    """
    # The bound words are hashed once each, then the hashes of a shingle's words together.
    words = F.filter(F.split(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - shingle_words)
        return F.when(F.size(hashes) >= shingle_words, F.transform(starts, lambda i: F.shiftrightunsigned(
            F.xxhash64(*[F.get(hashes, i + n) for n in range(shingle_words)]), 64 - HASH_BITS))).when(
            F.size(hashes) > 0, F.array(F.shiftrightunsigned(F.xxhash64(hashes), 64 - HASH_BITS))).otherwise(
            F.array().cast("array<bigint>"))

    hashed = F.array(F.transform(words, lambda w: F.xxhash64(w)))
    return F.slice(F.sort_array(F.array_distinct(F.flatten(F.transform(hashed, shingles)))), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of both texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of all distinct shingles that both texts have; 1 for two empty sketches."""
    both = merged(a, b, size)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles, exact below ``size``."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        (size - 1) * float(2**HASH_BITS) / (F.element_at(a, size) + 1))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's distinct shingles that the second has; 1 if it has none."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as fixed-width hexadecimal digits."""
    digits = HASH_BITS // 4
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), digits, "0"))), "")


def from_text(text: Column) -> Column:
    """The sketch that ``as_text`` wrote."""
    digits = HASH_BITS // 4
    return F.transform(F.regexp_extract_all(text, F.lit(f"[0-9a-f]{{{digits}}}"), F.lit(0)),
                       lambda h: F.conv(h, 16, 10).cast("long"))
