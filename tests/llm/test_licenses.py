import pytest

from duesight.llm.licenses import PHRASES, scan_licenses, signature_rules

from .conftest import lower_words


@pytest.mark.parametrize("text, labels, score", [
    ("GNU Lesser General Public License v2.1", "gpl,lgpl-2.1", 0.8),
    ("SPDX-License-Identifier: MIT", "mit", 1.0),
    ("Licensed under the Apache License, Version 2.0.", "apache,apache-2.0", 0.95),
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc-4.0", 0.95),
    ("mit der Lizenz, no license named", "", 0.0)])
def test_labels(spark, text, labels, score):
    row = scan_licenses(spark.createDataFrame([(text,)], "text string")).first()
    assert (row["labels"], row["score"]) == (labels, score)


@pytest.mark.parametrize("text, label", [
    ("Released under the MIT.", "mit"), ("Distributed under GPL v3", "gpl-3.0"), ("available under Apache 2.0", "apache-2.0"),
    ("Published under the terms of the BSD", "bsd"), ("Provided under the terms of MPL 2.0", "mpl-2.0"),
    ("Released under the terms of the Creative Commons Attribution Non Commercial No Derivatives Works version 4.0 or later",
     "cc-by-nc-nd-4.0")])
def test_statements_without_the_word_license(spark, text, label):
    row = scan_licenses(spark.createDataFrame([(text,)], "text string")).first()
    assert (row["labels"], row["score"]) == (label, 0.95)


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the GPLv3", "gpl-3.0"), ("Licensed under the AGPLv3", "agpl-3.0"), ("Licensed under the LGPLv2.1", "lgpl-2.1"),
    ("Licensed under the MPLv2", "mpl-2.0"), ("Licensed under the Apache2", "apache-2.0"),
    ("SPDX-License-Identifier: (MIT OR Apache-2.0)", "apache-2.0,mit"),
    ("SPDX-License-Identifier: MIT AND ISC AND GPL-2.0-only", "gpl-2.0,isc,mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated", "mit"),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided", "bsd"),
    ("You are hereby invited to the redistribution of land", "")])
def test_short_names_expressions_and_own_texts(spark, text, labels):
    assert scan_licenses(spark.createDataFrame([(text,)], "text string")).first()["labels"] == labels


@pytest.mark.parametrize("text, labels", [
    ("GNU Lesser General Public License version 3 or the GNU General Public License version 3", "gpl,gpl-3.0,lgpl-3.0"),
    ("Licensed under the LGPL license 2.1, " + "and so on " * 4 + "or the GPL license 2.0", "gpl-2.0,lgpl-2.1"),
    ("x " * 9 + "GNU Lesser General Public License v3 " + "x " * 17 + "license", "gpl,lgpl-3.0")])
def test_every_license_of_a_text_is_found(spark, text, labels):
    assert scan_licenses(spark.createDataFrame([(text,)], "text string")).first()["labels"] == labels


def test_phrases_match_a_word_by_word_search(spark, odd_docs, odd_texts):
    texts = odd_texts + [(20, "MIT License mit license, MIT-license x"), (21, "A General Public License and an apache license")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    want = []
    for i, t in texts:
        words = lower_words(t)
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        want.append((str(i), len(words), len(places), min(places, default=(None,))[0], max(places, default=(None,))[0],
                     ",".join(sorted({label for _, label in places}))))
    got = [(str(r["doc_id"]), *r[2:7]) for r in scan_licenses(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert scan_licenses(odd_docs).columns.count("n_words") == 1 and scan_licenses(docs.limit(0)).count() == 0
    assert len(signature_rules()) > 200
