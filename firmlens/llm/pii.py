"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict rules find what is surely personal data. A character-level tagger, trained on the spans that
the rules find in a bounded sample of windows, adds spans that look the same but miss a rule. All
personal data of these kinds holds a digit or an @, so the tagger reads the windows around them. The
windows overlap; every character gets its tag from the window in which it is farthest from an edge,
and spans are read from the joined tags of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.llm.sequence_tagger import Tagger, codes
from firmlens.llm.text_arrays import blocks

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, index of the kind, end

# Each window reads HALF characters on both sides of the ones that it tags.
STEP, HALF = 48, 24
TRAINING_WINDOWS = 1000
DECODED_TOGETHER = 1024

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match always takes all digits it can, so a search need not start inside a number.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _is_card(digits: list[int]) -> bool:
    """14 to 19 digits that pass the Luhn check."""
    if not 14 <= len(digits) <= 19:
        return False
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """What the strict rules find, by start, then kind; each kind is searched on its own."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        # Before an @ that belongs to no address nothing can start, for no address crosses it.
        last = domain.end() if domain else at + 1
        at = text.find("@", last)
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
               for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(_digits(m[0]))]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _window_numbers(text: str) -> list[int]:
    """The windows that see a digit or an @."""
    numbers = set()
    for match in _ANCHOR.finditer(text):
        at = match.start()
        numbers.update(range(max(0, (at - HALF) // STEP), (at + HALF) // STEP + 1))
    return sorted(n for n in numbers if n * STEP < len(text))


def _window(values: np.ndarray, number: int) -> np.ndarray:
    """The values that a window reads, with 0 beyond the text's edges."""
    start, end = number * STEP - HALF, (number + 1) * STEP + HALF
    part = values[max(0, start):end]
    return np.pad(part, (max(0, -start), end - max(0, start) - len(part)))


def _tags(text: str, spans: list[Span]) -> np.ndarray:
    tags = np.zeros(len(text), np.int64)
    for start, kind, end in spans:
        tags[start:end] = kind + 1
    return tags


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in blocks of bounded text size, so that a worker's memory doesn't depend on the texts' length."""
    for batch in batches:
        yield from blocks(batch, "text")


def train(docs: DataFrame, max_windows: int = TRAINING_WINDOWS, rounds: int = 6) -> Tagger:
    """A tagger for the spans that the rules find in ``docs`` (doc_id, text).

    At most ``max_windows`` windows with personal data and as many without take part, chosen by a
    hash from all texts; these short windows are fitted on the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _small(batches):
            rows = []
            for text in part.column("text"):
                text = text.as_py() or ""
                numbers = _window_numbers(text)
                if numbers:
                    tags, characters = _tags(text, rule_spans(text)), codes(text)
                for number in numbers:
                    own = _window(tags, number).astype(np.uint8)
                    rows.append((_window(characters, number).astype(np.uint8).tobytes(), own.tobytes(),
                                 bool(own.any())))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary()),
                 pa.array([r[2] for r in rows], pa.bool_())], ["characters", "tags", "found"])

    windows = docs.select("text").mapInArrow(run, "characters binary, tags binary, found boolean")
    both = Tagger(len(KINDS) + 1)
    # A hash of the content orders the windows, so the same texts give the same sample.
    first = F.struct(F.xxhash64("characters"), "characters", "tags")
    chosen = [w for found in (True, False) for w in windows.filter(F.col("found") == found)
              .dropDuplicates(["characters"]).orderBy(first).limit(max_windows).collect()]
    if chosen:
        characters, tags = (np.array([np.frombuffer(w[k], np.uint8) for w in chosen], np.int64)
                            for k in ("characters", "tags"))
        both.fit(characters, tags, rounds)
    return both


def _plausible(kind: int, text: str) -> bool:
    """Whether an added span has at least the outline of its kind."""
    digits = len(_digits(text))
    return (("@" in text.strip("@") and len(text) >= 6), text.count(".") == 3 and digits >= 4,
            12 <= digits <= 19, 7 <= digits <= 15)[kind]


def find_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text the rules' spans, and all spans: those and what the tagger adds beside them."""
    wanted = [(i, number) for i, text in enumerate(texts) for number in _window_numbers(text)]
    tags = {i: np.zeros(len(texts[i]), np.int64) for i, _ in wanted}
    characters = {i: codes(texts[i]) for i in tags}
    for begin in range(0, len(wanted), DECODED_TOGETHER):
        part = wanted[begin:begin + DECODED_TOGETHER]
        for (i, number), found in zip(part, tagger.decode(np.stack([_window(characters[i], n) for i, n in part]))):
            own = tags[i][number * STEP:(number + 1) * STEP]
            own[:] = found[HALF:HALF + len(own)]
    result = []
    for i, text in enumerate(texts):
        base = rule_spans(text) if i in tags else []
        added = []
        if i in tags and tags[i].any():
            taken = _tags(text, base) > 0
            edges = np.flatnonzero(np.diff(tags[i], prepend=0, append=0))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                kind = int(tags[i][start]) - 1
                if kind >= 0 and not taken[start:end].any() and _plausible(kind, text[start:end]):
                    added.append((start, kind, end))
        result.append((base, sorted(base + added)))
    return result


def mask(text: str, spans: list[Span]) -> str:
    """The text with a mark such as [email] in place of each span; overlapping spans share the first's."""
    parts, last = [], 0
    for start, kind, end in spans:
        if start >= last:
            parts += [text[last:start], f"[{KINDS[kind]}]"]
        last = max(last, end)
    return "".join(parts) + text[last:]


def mask_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with all columns and the personal data in text masked; null texts stay null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _small(batches):
            texts = part.column("text").to_pylist()
            found = find_spans([t or "" for t in texts], tagger)
            masked = [t and mask(t, spans) for t, (_, spans) in zip(texts, found)]
            yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(masked, pa.string()))

    return docs.mapInArrow(run, docs.schema)
