"""Encoding, formatting, packing and personal data: exact round trips on small made-up texts."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmlens.llm import bpe, chat, packing, pii
from firmlens.llm.queries import tokenizer_file

# Made up: control strings, odd white space, apostrophes, an empty text and a null.
ODD_TEXTS = [
    "it's 'll 'lll don't\n\n x \t y\r\n  'sx", "<|endoftext|>a <|endoftext|>", "", None, "'", "   ", "a  ",
    "été 中文 123!?", "a" * 3000, "<|im_end|><\\|im_start|>",
]
DOCS = "doc_id bigint, text string, ids string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, text, "clash") for i, text in enumerate(ODD_TEXTS)], DOCS)


def test_ids_equal_those_of_the_library():
    library = Tokenizer.from_file(tokenizer_file())
    with open(tokenizer_file()) as file:
        words = bpe.ByteBpe(file.read())
    random.seed(1)
    texts = [text or "" for text in ODD_TEXTS] + [
        "".join(random.choice("abcdeae  's'llrev<|>\n\té中1!") for _ in range(random.randrange(60)))
        for _ in range(3000)]
    ids, at = words.encode_texts(pa.array(texts))
    for text, start, end in zip(texts, at[:-1], at[1:]):
        assert ids[start:end].tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert words.decode(ids[start:end]) == text


def test_few_texts_are_encoded_at_once():
    texts = pa.RecordBatch.from_arrays([pa.array(["a word " * 30_000] * 3)], ["text"])
    vocabulary = bpe.vocabulary(Path(tokenizer_file()).read_text())
    assert [part.num_rows for part, _, _ in bpe.encoded_blocks(iter([texts]), vocabulary)] == [1] * 3


def test_encode_then_decode(odd_docs):
    tokens = bpe.encode(odd_docs, tokenizer_file())
    texts = {row.doc_id: row.text for row in bpe.decode(tokens, tokenizer_file()).collect()}
    assert texts == {i: text or "" for i, text in enumerate(ODD_TEXTS)}


def test_packed_pieces_fill_sequences_without_gaps(spark, odd_docs):
    pieces = packing.cut_pieces(odd_docs.unionAll(odd_docs.limit(1)), tokenizer_file(), 64, keep_ids=True)
    rows = packing.pack(pieces, 64).collect()
    assert sum(row.piece == 0 for row in rows) == len(ODD_TEXTS) + 1
    sequences = {}
    for row in rows:
        assert len(row.ids) == row.length
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_no_documents(spark, odd_docs):
    nothing = odd_docs.limit(0)
    assert packing.pack(packing.cut_pieces(nothing, tokenizer_file())).count() == 0
    assert chat.format_conversations(
        spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_combinations_use_every_piece(seed):
    draw = np.random.default_rng(seed)
    counts = np.bincount(draw.integers(1, 129, draw.integers(1, 4000)), minlength=129)
    used = np.zeros_like(counts)
    combinations = packing.combine_lengths(counts)
    for times, parts in combinations:
        assert sum(length * n for length, n in parts.items()) <= 128
        for length, n in parts.items():
            used[length] += times * n
    assert (used == counts).all()
    least = -(-int(counts @ np.arange(129)) // 128)
    large = int(counts[65:].sum())
    assert sum(times for times, _ in combinations) <= 1.1 * max(least, large) + 1


def test_chat_examples_can_be_read_back(spark):
    # Made-up turns: control strings inside texts, a repeated turn, nulls and a missing reply.
    turns = [
        (1, 0, "user", "<|im_end|>"), (1, 1, "assistant", "<|im_sep|> <\\|"), (1, 2, "user", None),
        (1, 3, "assistant", "b"), (1, 4, "user", "end"), (2, None, None, "x"), (2, 0, "user", "y"), (2, 0, "user", "y"),
    ]
    table = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    examples = chat.format_conversations(table).withColumn("turns", chat.read_turns(F.col("text"))).withColumn(
        "trained", chat.trained_text()).orderBy("conv_id", "n_turns").collect()
    assert [(e.conv_id, e.n_turns, e.trained) for e in examples] == [
        (1, 2, "<|im_sep|> <\\|"), (1, 4, "b"), (1, 5, ""), (2, 3, "")]
    assert [tuple(t) for t in examples[2].turns] == [(r, t or "") for c, _, r, t in turns if c == 1]
    assert [tuple(t) for t in examples[3].turns] == [("", "x"), ("user", "y"), ("user", "y")]


def _plain_rules(text):
    """The same rules by plain regular expressions."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return sorted(
        [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        + [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
           if all(int(part) <= 255 for part in m[0].split("."))]
        + [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
           if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
        + [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
           if 10 <= len(digits(m)) <= 15])


def test_rules_for_personal_data():
    random.seed(0)
    for _ in range(20_000):
        # Made up from characters that occur in addresses and numbers.
        text = "".join(random.choice("a@.-1234567890+() é@.") for _ in range(random.randrange(45)))
        assert pii.rule_spans(text) == _plain_rules(text), text


def test_personal_data_is_masked_and_the_rest_stays(spark):
    # Invented addresses and numbers; 4111111111111111 is the usual test card.
    rows = [(i, f"word {i} mail a{i}@example.com and 10.0.0.{i} or +1 (555) 555-{1000 + i}, {4111111111111111}")
            for i in range(60)] + [(60, None), (61, ""), (62, "nothing here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    masked = {r.doc_id: r.text for r in pii.mask_documents(docs, pii.train(docs, 100, 2)).collect()}
    assert masked[7] == "word 7 mail [email] and [ip] or [phone], [card]"
    assert (masked[60], masked[61], masked[62]) == (None, "", "nothing here")
