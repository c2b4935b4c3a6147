"""License signatures on made-up texts: known wordings, overlaps, and the same result without key words."""

import random
import re

import pyarrow as pa
import pytest

from firmlens.llm.license_rules import LONGEST, rules
from firmlens.llm.license_scan import PHRASES, _strongest, matches, scan, scan_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("text, labels", [
    ("Released under the MIT License.", ["mit"]),
    ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
    ("SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]),
    ("the GNU Lesser General Public License", ["lgpl"]),
    ("Licensed under CC BY-NC 4.0. All rights\nreserved.", ["cc-by-nc-4.0", "reserved"]),
    ("das kommt mit der Lizenz, all the rights are reserved", []),
    ("dual: BSD-3-Clause license or MIT license", ["bsd-3-clause", "mit"]),
])
def test_known_wordings(text, labels):
    found, = scan_texts(pa.array([text]), PHRASES)
    assert [d[2] for d in found["detections"]] == labels


def test_key_words_lose_no_match():
    draw, vocabulary = random.Random(1), sorted({w for r in rules() for w in r.keys} | set(
        "by nc sa nd 2 3 4 0 1 gnu version under released the all reserved of any kind clause Été 中文".split()))
    texts = [" ".join(draw.choice(vocabulary) for _ in range(draw.choice([0, 3, 30, 400]))) for _ in range(150)]
    texts += [" filler".join([""] * 200) + " MIT license " + " filler".join([""] * 200)]
    for text, found in zip(texts, scan_texts(pa.array(texts), PHRASES)):
        words = _words(text)
        every = matches(words, rules())
        assert all(end - start <= LONGEST for start, end, _ in every)
        assert found["n_words"] == len(words) and found["detections"] == _strongest(every)
        assert found["phrases"] == sorted(
            (i, label) for label, phrase in PHRASES.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split())


def test_odd_documents(spark):
    rows = [(1, None, "x"), (2, "", None), (3, "GPL, GPL; gpl " * 30_000, "x"), (3, "cc by", "x"), (None, "cc-by", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, detections string")
    found = scan(docs).collect()
    assert sorted((r.n_words, len(r.phrases), len(r.detections)) for r in found) == [
        (0, 0, 0), (0, 0, 0), (2, 1, 1), (2, 1, 1), (90_000, 0, 90_000)]
    assert scan(docs.limit(0)).count() == 0
