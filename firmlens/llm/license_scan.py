"""Licenses and rights statements in texts, by ordered signature rules.

A text's words are its runs of letters and digits, so punctuation, case and line breaks don't matter. All
words are hashed at once and compared with the rules' key words. Only around key words is any regular
expression tried, and only those rules whose key words stand there. Of overlapping detections, one that
lies within a detection of a stronger or equally strong rule is dropped: "GPL version 3" says more than the
"GPL" in it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmlens.llm.license_rules import LONGEST, Rule, rules
from firmlens.llm.text_arrays import LOWER, blocks, byte_values, span_hashes, terms, utf8

# Phrases whose places are counted, whatever the rules make of them.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

Detection = tuple[int, int, str, float]
_DETECTION = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("label", pa.string()),
                        ("confidence", pa.float64())])


def _hashes(words: list[str]) -> np.ndarray:
    data, offsets = utf8(pa.array(words))
    return span_hashes(byte_values(data, lower=True), offsets[:-1], offsets[1:])


@lru_cache(maxsize=1)
def _rules_by_key() -> tuple[np.ndarray, list[list[Rule]]]:
    """Sorted hashes of all key words, and the rules of each."""
    by_key: dict[str, list[Rule]] = {}
    for rule in rules():
        for key in rule.keys:
            by_key.setdefault(key, []).append(rule)
    hashes = _hashes(list(by_key))
    order = np.argsort(hashes)
    return hashes[order], [list(by_key.values())[i] for i in order]


def _phrase_places(hashes: np.ndarray, first: np.ndarray, phrase: str) -> np.ndarray:
    """Where all words of ``phrase`` stand one after another within one text."""
    wanted = _hashes(phrase.split())
    at = np.flatnonzero(hashes[:max(len(hashes) - len(wanted) + 1, 0)] == wanted[0])
    for step, word in enumerate(wanted):
        at = at[hashes[at + step] == word]
    return at[np.searchsorted(first, at, "right") == np.searchsorted(first, at + len(wanted) - 1, "right")]


def _windows(places: np.ndarray, low: int, high: int) -> list[tuple[int, int]]:
    """The words around key words that a match can reach, joined where they meet."""
    apart = np.flatnonzero(np.diff(places) > 2 * LONGEST)
    begins, ends = places[np.r_[0, apart + 1]] - LONGEST, places[np.r_[apart, len(places) - 1]] + LONGEST + 1
    return [(max(int(a), low), min(int(b), high)) for a, b in zip(begins, ends)]


def _strongest(found: list[tuple[int, int, Rule]]) -> list[Detection]:
    """Detections that lie in no other of a stronger rule, or of an equally sure one that is longer."""
    kept: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)
    result = []
    for start, end, rule in sorted(found, key=lambda x: (-x[2].confidence, x[0] - x[1], x[2].priority, x[0])):
        # No detection is longer than LONGEST, so one around this starts in the same stretch or the one before.
        stretch = start // LONGEST
        if not any(a <= start and end <= b for a, b in kept[stretch] + kept[stretch - 1]):
            kept[stretch].append((start, end))
            result.append((start, end - 1, rule.label, rule.confidence))
    return sorted(result)


def matches(words: list[str], candidates: Iterable[Rule], begin: int = 0) -> list[tuple[int, int, Rule]]:
    """(first word, end, rule) of all matches; ``begin`` is the place of the first of ``words``."""
    text = " ".join(words)
    at = list(accumulate((len(word) + 1 for word in words), initial=0))
    return [(begin + bisect_left(at, match.start()), begin + bisect_left(at, match.end()), rule)
            for rule in candidates for match in rule.pattern.finditer(text)]


def scan_texts(texts: pa.Array, phrases: Mapping[str, str]) -> Iterator[dict]:
    """For each text its number of words, the labelled places of the phrases, and the detections."""
    data, offsets = utf8(texts)
    starts, ends, first = terms(data, offsets)
    hashes = span_hashes(byte_values(data, lower=True), starts, ends)
    keys, of_key = _rules_by_key()
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    hits = np.flatnonzero(keys[at] == hashes)
    own_hits = np.searchsorted(hits, first)
    places = {label: _phrase_places(hashes, first, phrase) for label, phrase in phrases.items()}
    for text, (low, high) in enumerate(zip(first[:-1], first[1:])):
        found = []
        mine = hits[own_hits[text]:own_hits[text + 1]]
        for begin, end in _windows(mine, low, high) if len(mine) else []:
            present = np.unique(at[mine[np.searchsorted(mine, begin):np.searchsorted(mine, end)]])
            candidates = {rule.priority: rule for key in present for rule in of_key[key]}
            words = [LOWER[data[a:b]].tobytes().decode() for a, b in zip(starts[begin:end], ends[begin:end])]
            found += matches(words, candidates.values(), begin - int(low))
        yield {"n_words": int(high - low), "detections": _strongest(found),
               "phrases": sorted((int(place - low), label) for label, all_ in places.items()
                                 for place in all_[np.searchsorted(all_, low):np.searchsorted(all_, high)])}


def scan(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Licenses and rights statements in each document.

    ``docs`` has doc_id and text; other columns are ignored. Returns a row for every row:

    - n_words: number of words; null and empty texts have none
    - phrases: (word, label) for every place where a phrase of ``phrases`` (label to words) starts
    - detections: (first_word, last_word, label, confidence) of the rules, in order; words count from 0
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                found = list(scan_texts(part.column("text"), phrases))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([x["n_words"] for x in found], pa.int64()),
                     pa.array([[dict(zip(("word", "label"), p)) for p in x["phrases"]] for x in found],
                              pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
                     pa.array([[dict(zip(_DETECTION.names, d)) for d in x["detections"]] for x in found],
                              pa.list_(_DETECTION))],
                    ["doc_id", "n_words", "phrases", "detections"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, phrases array<struct<word: bigint, label: string>>, detections "
             "array<struct<first_word: bigint, last_word: bigint, label: string, confidence: double>>")
