"""License mentions in texts by ordered signature rules, as column expressions.

A text is reduced to lower-case words.  Around every word that a license statement can't do
without ("license", "under", ...) the rules are tried whose keyword stands there.  A rule is a
regular expression with a label and a rank; of overlapping finds, one that lies within a find of
a better rank is dropped, so "GNU Lesser General Public License v2.1" isn't also the GPL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.llm.tables import read

# Phrases whose every place is counted, and the label each gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label: (keyword, expression for the name, versions).  Names are in words as reduced: "BY-NC" is "by nc".
LICENSES = {
    "mit": ("mit", "mit", ()),
    "mit-0": ("mit", "mit (?:0|no attribution)", ()),
    "x11": ("x11", "x11", ()),
    "isc": ("isc", "isc", ()),
    "apache": ("apache", "apache(?: software)?", ("1.0", "1.1", "2.0")),
    "agpl": ("affero|agpl", "(?:gnu )?(?:affero(?: general public)?|agpl)", ("1.0", "3.0")),
    "lgpl": ("lesser|library|lgpl", "(?:gnu )?(?:(?:lesser|library)(?: general public)?|lgpl)", ("2.0", "2.1", "3.0")),
    "gpl": ("general|gpl", "(?:gnu )?(?:general public|gpl)", ("1.0", "2.0", "3.0")),
    "gfdl": ("documentation|gfdl", "(?:gnu )?(?:free documentation|gfdl)", ("1.1", "1.2", "1.3")),
    "bsd": ("bsd", "bsd", ()),
    "0bsd": ("bsd|0bsd", "(?:0bsd|zero clause bsd|bsd (?:0|zero) clause)", ()),
    "bsd-2-clause": ("bsd", "(?:(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd|freebsd)", ()),
    "bsd-3-clause": ("bsd", "(?:(?:3|three) clause bsd|bsd (?:3|three) clause|(?:new|modified|revised) bsd)", ()),
    "bsd-4-clause": ("bsd", "(?:(?:4|four) clause bsd|bsd (?:4|four) clause|original bsd)", ()),
    "mpl": ("mozilla|mpl", "(?:mozilla public|mpl)", ("1.0", "1.1", "2.0")),
    "epl": ("eclipse|epl", "(?:eclipse public|epl)", ("1.0", "2.0")),
    "edl": ("eclipse|edl", "(?:eclipse distribution|edl)", ("1.0",)),
    "cddl": ("distribution|cddl", "(?:common development and distribution|cddl)", ("1.0", "1.1")),
    "cpl": ("common|cpl", "(?:common public|cpl)", ("1.0",)),
    "cpal": ("attribution|cpal", "(?:common public attribution|cpal)", ("1.0",)),
    "eupl": ("european|eupl", "(?:european union public|eupl)", ("1.0", "1.1", "1.2")),
    "osl": ("open|osl", "(?:open software|osl)", ("1.0", "2.0", "2.1", "3.0")),
    "afl": ("academic|afl", "(?:academic free|afl)", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    "artistic": ("artistic", "artistic", ("1.0", "2.0")),
    "boost": ("boost|bsl", "(?:boost(?: software)?|bsl)", ("1.0",)),
    "zlib": ("zlib", "zlib(?: libpng)?", ()),
    "libpng": ("libpng", "libpng", ("2.0",)),
    "unlicense": ("unlicense", "unlicense", ()),
    "wtfpl": ("wtfpl", "wtfpl", ("2.0",)),
    "cc0": ("cc0|zero", "(?:cc0|creative commons zero|cc zero)", ("1.0",)),
    "python": ("python|psf", "(?:python(?: software foundation)?|psf)", ("2.0",)),
    "ruby": ("ruby", "ruby", ()),
    "php": ("php", "php", ("3.0", "3.01")),
    "openssl": ("openssl", "openssl", ()),
    "ofl": ("ofl|font", "(?:(?:sil )?open font|(?:sil )?ofl)", ("1.0", "1.1")),
    "ms-pl": ("microsoft|ms", "(?:microsoft public|ms pl)", ()),
    "ms-rl": ("microsoft|ms", "(?:microsoft reciprocal|ms rl)", ()),
    "ncsa": ("ncsa|illinois", "(?:university of illinois(?: ncsa)?|ncsa)(?: open source)?", ()),
    "postgresql": ("postgresql", "postgresql", ()),
    "upl": ("upl|universal", "(?:universal permissive|upl)", ("1.0",)),
    "odbl": ("database|odbl", "(?:open (?:data commons open )?database|odbl)", ("1.0",)),
    "odc-by": ("odc", "(?:open data commons attribution|odc by)", ("1.0",)),
    "bsl": ("business|busl", "(?:business source|busl)", ("1.1",)),
    "sspl": ("server|sspl", "(?:server side public|sspl)", ("1.0",)),
    "elastic": ("elastic", "elastic", ("2.0",)),
    "openrail": ("openrail|rail", "(?:creativeml )?(?:open ?rail(?: m)?)", ()),
    "llama": ("llama", "llama(?: [234](?: [0-9])?)?(?: community)?", ()),
    "json": ("json", "json", ()),
    "w3c": ("w3c", "w3c(?: software(?: notice and)?)?", ()),
} | {
    f"cc-{'-'.join(terms.split())}": ("cc|creative", f"(?:cc|creative commons) (?:{terms}|{words})", ("1.0", "2.0", "2.5", "3.0", "4.0"))
    for terms, words in {
        "by": "attribution", "by sa": "attribution share ?alike", "by nd": "attribution no ?deriv(?:ative)?s(?: works)?",
        "by nc": "attribution non ?commercial", "by nc sa": "attribution non ?commercial share ?alike",
        "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s(?: works)?"}.items()
}

# How a statement names a license, best first: (expression around {name} and {version}, certainty).
FORMS = (
    ("spdx license identifier {name}{version}", 1.0),
    ("(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?"
     "{name}(?: licen[cs]e)?{version}", 0.95),
    ("{name} (?:public )?licen[cs]e{version}", 0.8),
    ("licen[cs]e {name}{version}", 0.6),
)

# Sentences of the licenses' own texts, each after a word that it can't do without.
OWN_TEXTS = {
    "mit": ("hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    "isc": ("hereby", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    "boost": ("hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    "bsd": ("redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    "unlicense": ("unencumbered", "this is free and unencumbered software released into the public domain"),
}

# Every statement holds one of these words.
SIGNS = ("license", "licence", "licensed", "licenced", "licenses", "licences", "spdx", "unlicense", "under", "hereby",
         "redistribution", "unencumbered")
# Words on either side of such a word that the longest statement takes up.
_REACH = 20
_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A text without this holds no phrase and no statement.
_SIGN = r"(?i)licen[cs]e|spdx|\b(?:under|hereby|redistribution|unencumbered)\b"
# Between two licenses of one SPDX expression.
_SPDX_NEXT = r"(?<= spdx license identifier [^ ].{0,60}) (or|and) "


@dataclass(frozen=True)
class Rule:
    """``pattern`` on words padded with spaces, tried where one of ``keywords`` stands; low ranks win."""

    rank: int
    label: str
    keywords: str
    pattern: str
    certainty: float


def signature_rules() -> list[Rule]:
    """A rule for every license, version and form, then for the licenses' own texts; longer names and stated versions rank first."""
    found = []
    for label, (keywords, name, versions) in LICENSES.items():
        for version in (*versions, None):
            number = r"(?: version| v)? ?v?{}(?! [0-9] )(?: only| or later)?".format(
                version.replace(".0", "(?: 0)?").replace(".", " ")) if version else ""
            for form, certainty in FORMS:
                found.append((version is None, -certainty, -len(name), f"{label}-{version}" if version else label,
                              keywords, f" {form.format(name=name, version=number)}(?= )", certainty))
    rules = [Rule(rank, *rule[3:]) for rank, rule in enumerate(sorted(found))]
    return rules + [Rule(len(rules) + i, label, keyword, f" {sentence}(?= )", 0.9)
                    for i, (label, (keyword, sentence)) in enumerate(OWN_TEXTS.items())]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _rule_table(rules: list[Rule]) -> Column:
    """Keyword alternatives with their rules, as one constant."""
    by_keyword: dict[str, list[Rule]] = {}
    for rule in rules:
        by_keyword.setdefault(rule.keywords, []).append(rule)

    def quote(s: str) -> str:
        return "'" + s.replace("\\", "\\\\") + "'"

    return F.expr("array(" + ", ".join(
        f"struct({quote(f' (?:{words})(?:v?[0-9]+)? ')} as keyword, array(" + ", ".join(
            f"struct({r.rank} as rank, {quote(r.label)} as label, {quote(r.pattern)} as pattern, "
            f"{r.certainty}D as certainty)" for r in own) + ") as rules)"
        for words, own in by_keyword.items()) + ")")


def _matches(statement: Column, rule: Column) -> Column:
    """Every match of a rule in a statement, with its place."""
    between, matched = F.split(statement, rule["pattern"], -1), F.regexp_extract_all(statement, rule["pattern"], F.lit(0))
    return F.flatten(F.transform(F.array(F.struct(between.alias("between"), matched.alias("matched"))), lambda m: F.transform(
        m["matched"], lambda text, i: F.struct(
            rule["rank"].alias("rank"), rule["label"].alias("label"), rule["certainty"].alias("certainty"),
            (F.length(F.array_join(F.slice(m["between"], F.lit(1), i + 1), ""))
             + F.length(F.array_join(F.slice(m["matched"], F.lit(1), i), ""))).alias("start"),
            F.length(text).alias("size")))))


def _finds(statement: Column, sign: Column, table: Column) -> Column:
    """Finds around the character number ``sign`` that don't lie within a find of a better rank.

    Finds elsewhere in the statement may be cut off at its ends; they have a statement of their own.
    """
    tried = F.flatten(F.transform(F.filter(table, lambda k: F.regexp_like(statement, k["keyword"])), lambda k: k["rules"]))
    matching = F.filter(tried, lambda r: F.regexp_like(statement, r["pattern"]))
    found = F.filter(F.flatten(F.transform(matching, lambda r: _matches(statement, r))),
                     lambda f: (f["start"] <= sign) & (f["start"] + f["size"] > sign))
    return F.flatten(F.transform(F.array(found), lambda all_found: F.filter(all_found, lambda f: ~F.exists(
        all_found, lambda o: (o["rank"] < f["rank"]) & (o["start"] <= f["start"])
        & (o["start"] + o["size"] >= f["start"] + f["size"])))))


def scan_licenses(docs: DataFrame, text_column: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with n_words, n_base, first_word, last_word, base_labels, labels and score added.

    ``n_base`` counts the places of ``PHRASES``; ``first_word`` and ``last_word`` are the
    smallest and largest word number where one starts, or null.  ``labels`` holds the labels of
    phrases and rules, ``score`` the certainty of the surest find (0 without one).  A null or
    wordless text has no words and empty labels.  Columns of these names are replaced.
    """
    table = _rule_table(rules or signature_rules())
    added = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    whole = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    words = F.trim(F.regexp_replace(whole, _NOT_WORD, " "))
    row = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added], words.alias("_words"))
    row = row.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in added],
        F.when(F.col("_words") == "", 0).otherwise(_spaces(F.col("_words")) + 1).cast("long").alias("n_words"),
        F.when(F.regexp_like("_words", F.lit(_SIGN)), F.concat(
            F.lit(" "), F.translate("_words", capitals, capitals.lower()), F.lit(" "))).alias("_words"))
    text = F.col("_words")

    places, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        padded, there = f" {phrase} ", F.contains(text, F.lit(f" {phrase} "))
        places.append(F.when(there, F.regexp_count(text, F.lit(f" {phrase}(?= )"))).otherwise(0))
        firsts.append(F.when(there, _spaces(F.substring_index(text, padded, 1))))
        lasts.append(F.when(there, F.col("n_words") - len(phrase.split()) - _spaces(F.substring_index(text, padded, -1))))
        labels.append(F.when(there, label))

    # "identifier: MIT OR ISC" reads as two statements.
    spelled_out = F.when(F.contains(text, F.lit(" spdx ")), F.regexp_replace(
        text, _SPDX_NEXT, " $1 spdx license identifier ")).otherwise(text)
    every_word = F.split(F.trim(spelled_out), " ")
    signs = F.filter(F.sequence(F.lit(1), F.size("_split")),
                     lambda i: F.element_at(F.col("_split"), i).isin(*SIGNS))

    def joined(first: Column, count: Column) -> Column:
        return F.concat(F.lit(" "), F.array_join(F.slice(F.col("_split"), first, count), " "), F.lit(" "))

    def statement(i: Column) -> Column:
        first = F.greatest(i - _REACH, F.lit(1))
        before = F.when(i > first, F.length(joined(first, i - first))).otherwise(1)
        return F.struct(joined(first, F.lit(2 * _REACH + 1)).alias("words"), before.alias("sign"))

    statements = F.array_distinct(F.transform(signs, statement))
    signed = F.regexp_like(text, F.lit(f" (?:{'|'.join(SIGNS)}) "))
    row = row.select("*", F.coalesce(sum(places[1:], places[0]), F.lit(0)).cast("long").alias("n_base"),
                     F.array_min(F.array(*firsts)).cast("long").alias("first_word"),
                     F.array_max(F.array(*lasts)).cast("long").alias("last_word"),
                     F.array_sort(F.array_compact(F.array(*labels))).alias("_base"),
                     F.when(signed, every_word).alias("_split"))
    row = row.withColumn("_statements", F.when(F.col("_split").isNotNull(), statements))
    row = row.withColumn("_finds", F.flatten(F.transform("_statements", lambda s: _finds(s["words"], s["sign"], table))))
    found = F.coalesce(F.transform("_finds", lambda f: f["label"]), F.array().cast("array<string>"))
    sure = F.coalesce(F.array_max(F.transform("_finds", lambda f: f["certainty"])), F.lit(0.0))
    return row.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in added], "n_words", "n_base", "first_word", "last_word",
        F.array_join("_base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("_base", found)), ",").alias("labels"),
        F.greatest(sure, F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)).alias("score"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License mentions in every text of ``documents``."""
    return scan_licenses(read(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
