"""Byte-level BPE encoding and decoding that agree with the tokenizers library.

Speculate and verify: for every new word, greedy longest match proposes tokens. A sequence of tokens
is what BPE itself produces exactly when each two neighbours stay apart while BPE builds them, so one
vectorised check of all adjacent pairs accepts most proposals. Only words with a failing pair are
merged step by step.

A block of texts is split into words with array operations and each distinct word is encoded once;
workers remember words, up to a bound, across blocks.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.llm.text_arrays import STARTS_CHARACTER, blocks, gather, mix, span_hashes, utf8

# Words that one worker remembers (about 200 bytes each) before it starts anew.
REMEMBERED_WORDS = 400_000
# Bytes of text that are encoded at once; every one takes about a hundred bytes of memory meanwhile.
ENCODED_BYTES = 1 << 18
# Bytes beyond which a word is merged on its own.
LONG_WORD = 64

SPACE, LETTER, NUMBER, OTHER = range(4)
_NEVER = np.int64(1) << 40
# English endings that are a word of their own after an apostrophe.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    classes = np.full(0x110000, OTHER, np.uint8)
    codes = np.arange(0x110000, dtype="<u4")
    everything = np.delete(codes, slice(0xD800, 0xE000)).tobytes().decode("utf-32-le")
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, everything):
            first, last = ord(run[0][0]), ord(run[0][-1])
            classes[first:last + 1] = kind
    return classes


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _packed(tokens: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Each word's tokens as unsigned 32-bit integers, given all tokens end to end."""
    packed, ends = tokens.astype(np.uint32).tobytes(), (4 * np.cumsum(lengths)).tolist()
    return [packed[start:end] for start, end in zip([0, *ends], ends)]


class ByteBpe:
    """A byte-level BPE vocabulary from the text of a tokenizers JSON file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        kind = parts["pre_tokenizer"]
        if parts["normalizer"] or kind["type"] != "ByteLevel" or kind["add_prefix_space"]:
            raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
        as_byte, vocabulary = _byte_characters(), parts["model"]["vocab"]
        raw = {word: bytes(map(as_byte.__getitem__, word)) for word in vocabulary}
        self.id_of = {raw[word]: i for word, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for word, i in self.id_of.items():
            self.bytes_of[i] = word
        for word, i in self.special.items():
            self.bytes_of[i] = word.encode()
        # The lengths of the longer tokens that begin with the same four bytes, longest first.
        lengths: dict[bytes, set[int]] = {}
        for word in self.id_of:
            if len(word) > 3:
                lengths.setdefault(word[:4], set()).add(len(word))
        self.lengths_of = {start: (*sorted(found, reverse=True), 3, 2, 1) for start, found in lengths.items()}
        # The merge that makes a token: its number and its two sides; -1 for single bytes.
        self.rank, self.left, self.right = np.full(size, -1), np.arange(size), np.arange(size)
        self.merge_of = {}
        for number, merge in enumerate(parts["model"]["merges"]):
            a, b = (vocabulary[x] for x in (merge.split(" ") if isinstance(merge, str) else merge))
            whole = self.id_of[self.bytes_of[a] + self.bytes_of[b]]
            self.merge_of[a, b] = number, whole
            if self.rank[whole] < 0:
                self.rank[whole], self.left[whole], self.right[whole] = number, a, b
        keys = np.array([(a << 32) | b for a, b in self.merge_of], np.int64)
        order = np.argsort(keys)
        self.pairs = keys[order]
        self.pair_rank, self.pair_token = np.array([*self.merge_of.values()], np.int64)[order].T
        self._byte_tokens = np.array([self.id_of[bytes([b])] for b in range(256)], np.int64)
        self.known: dict[int, bytes] = {}

    def _merges(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the merge of each two tokens and the token it makes."""
        keys = (a << 32) | b
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.pair_rank[at], _NEVER), self.pair_token[at]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE keeps tokens a and b apart where they stand side by side.

        Undoes their merges from the last to the first. The tokens that then face each other must
        not have a merge that comes before the one undone; of equal merges the left one comes first.
        """
        apart = np.ones(len(a), bool)
        index, limit = np.arange(len(a)), np.full(len(a), _NEVER)
        while len(index):
            joined = self._merges(a, b)[0] < limit
            apart[index[joined]] = False
            made_a, made_b = self.rank[a], self.rank[b]
            go = ~joined & (np.maximum(made_a, made_b) >= 0)
            undo_a = made_a > made_b
            limit = np.where(undo_a, made_a, made_b + 1)[go]
            a, b = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go]
            index = index[go]
        return apart

    def _longest_matches(self, word: bytes) -> list[int]:
        found, at, token_of, lengths_of = [], 0, self.id_of.get, self.lengths_of.get
        size = len(word)
        while at < size:
            for length in lengths_of(word[at:at + 4], (3, 2, 1)):
                if at + length <= size and (token := token_of(word[at:at + length])) is not None:
                    break
            found.append(token)
            at += length
        return found

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """BPE step by step, one merge in every word at a time: the earliest, of equal ones the leftmost."""
        tokens = self._byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(word) for word in words])

        def merges(at: np.ndarray) -> np.ndarray:
            inner = (at >= 0) & (at + 1 < len(tokens))
            after = np.where(inner, at + 1, 0)
            inner &= owner[at] == owner[after]
            return np.where(inner, self._merges(tokens[at], tokens[after])[0], _NEVER)

        numbers = merges(np.arange(len(tokens)))
        while len(tokens):
            earliest = np.minimum.reduceat(numbers, np.searchsorted(owner, np.arange(len(words))))
            at = np.flatnonzero((numbers == earliest[owner]) & (numbers < _NEVER))
            if not len(at):
                break
            at = at[np.concatenate([[True], owner[at[1:]] != owner[at[:-1]]])]
            tokens[at] = self._merges(tokens[at], tokens[at + 1])[1]
            keep = np.ones(len(tokens), bool)
            keep[at + 1] = False
            tokens, owner, numbers = tokens[keep], owner[keep], numbers[keep]
            at -= np.arange(len(at))
            near = np.concatenate([at, at[at > 0] - 1])
            numbers[near] = merges(near)
        return _packed(tokens, np.bincount(owner, minlength=len(words)))

    def merge_long(self, word: bytes) -> list[int]:
        """The same for one word of any length, with a queue of merges."""
        tokens = [self.id_of[word[i:i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(word) and (merge := self.merge_of.get((tokens[i], tokens[j]))):
                heapq.heappush(queue, (merge[0], i, j, merge[1]))

        for i in range(len(word) - 1):
            offer(i, i + 1)
        while queue:
            number, i, j, whole = heapq.heappop(queue)
            if after[i] != j or self.merge_of.get((tokens[i], tokens[j])) != (number, whole):
                continue
            tokens[i], tokens[j], after[i] = whole, -1, after[j]
            if after[i] < len(word):
                before[after[i]] = i
            after[j] = -1
            offer(before[i], i)
            offer(i, after[i])
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, packed."""
        proposed = [self._longest_matches(word) for word in words]
        flat = np.fromiter(chain.from_iterable(proposed), np.int64)
        lengths = np.fromiter(map(len, proposed), np.int64, len(proposed))
        found, owner = _packed(flat, lengths), np.repeat(np.arange(len(proposed)), lengths)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failing = ~self.compatible(flat[inner], flat[inner + 1])
        again = np.unique(owner[inner[failing]]).tolist()
        short = [i for i in again if len(words[i]) <= LONG_WORD]
        for i, tokens in zip(short, self.merge_all([words[i] for i in short]) if short else []):
            found[i] = tokens
        for i in again:
            if len(words[i]) > LONG_WORD:
                found[i] = array("I", self.merge_long(words[i])).tobytes()
        return found

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' token ids end to end, and where each text's ids start, then their number."""
        data, offsets = utf8(texts)
        characters = np.concatenate([[0], np.cumsum(STARTS_CHARACTER[data])])[offsets]
        text = data.tobytes().decode()
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if not len(codes):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = self._word_starts(text, codes, characters)
        ends = np.append(starts[1:], len(codes))
        hashes, first, which = np.unique(
            span_hashes(_code_values()[codes], starts, ends), return_index=True, return_inverse=True)
        keys = hashes.tolist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        words = [text[starts[i]:ends[i]] for i in first[new]]
        plain = [i for i, word in enumerate(words) if word not in self.special]
        encoded = dict(zip(plain, self.encode_words([words[i].encode() for i in plain])))
        for i, word in enumerate(words):
            self.known[keys[new[i]]] = encoded[i] if i in encoded else array("I", [self.special[word]]).tobytes()
        parts = [self.known[key] for key in keys]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        ids = np.frombuffer(b"".join(parts), np.uint32)
        at = np.cumsum(lengths) - lengths
        total = np.concatenate([[0], np.cumsum(lengths[which])])
        return ids[gather(at[which], lengths[which])], total[np.searchsorted(starts, characters)]

    def _word_starts(self, text: str, codes: np.ndarray, texts_at: np.ndarray) -> np.ndarray:
        """Where the words start. A word is a run of letters, of numbers or of other characters.

        A space (U+0020) belongs to the word behind it; other white space stands alone, its last
        character apart from the rest where a word follows.
        """
        opens = np.zeros(len(codes) + 1, bool)
        opens[texts_at] = True
        special = []
        for word in self.special:
            at = text.find(word)
            while at >= 0:
                special.append((at, at + len(word)))
                at = text.find(word, at + len(word))
        for start, end in special:
            if not opens[start + 1:end].any():
                opens[[start, end]] = True
        kinds = _character_classes()[codes]
        starts = np.ones(len(codes), bool)
        starts[1:] = (kinds[1:] != kinds[:-1]) | opens[1:-1]
        # A white-space character with a word behind it starts a piece; a plain space takes the word.
        leads = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~opens[1:-1])
        starts[leads] = True
        starts[leads[codes[leads] == 0x20] + 1] = False
        marks = np.flatnonzero((codes == ord("'")) & starts)
        for i in marks.tolist():
            for ending in _ENDINGS:
                end = i + 1 + len(ending)
                if text.startswith(ending, i + 1) and not opens[i + 1:end].any():
                    starts[i + 1:end] = False
                    if end < len(codes) and kinds[end] == LETTER:
                        starts[end] = True
                    break
        for start, end in special:
            if opens[start] and opens[end]:
                starts[start + 1:end] = False
        return np.flatnonzero(starts)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _code_values() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=np.uint64))


@lru_cache(maxsize=1)
def vocabulary(definition: str) -> ByteBpe:
    """The vocabulary of a definition, kept by each worker."""
    return ByteBpe(definition)


def encoded_blocks(batches: Iterator[pa.RecordBatch], bpe: ByteBpe
                   ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches with a text column in blocks, with the ids of their texts and where each starts."""
    for batch in batches:
        for part in blocks(batch, "text", ENCODED_BYTES):
            yield part, *bpe.encode_texts(part.column("text"))


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``; null texts count as empty.

    ``tokenizer`` is the path of a tokenizers JSON file on the machine that starts the job. Its text,
    one or two megabytes, goes to the workers. Strings of special tokens in a text become those
    tokens; none is added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, at in encoded_blocks(batches, vocabulary(shared.value)):
            lists = pa.ListArray.from_arrays(at.astype(np.int32), ids.view(np.int32))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, ids array<int>")


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, text) of rows (doc_id, ids); null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(shared.value)
        for batch in batches:
            texts = [bpe.decode(np.array(x.values if x.is_valid else [], np.int64))
                     for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, text string")
