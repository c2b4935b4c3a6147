"""The language-data operators applied to a folder of tables, with digests of what they return.

Every function takes (spark, folder), reads whole tables and returns one row per document, piece or
rank. Texts, token ids and spans come from the operators; where they would only repeat the input,
their SHA-256 digests stand for them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions.skew import lookup_join
from firmlens.llm import (
    bpe, chat, language_model, license_scan, line_dedup, near_dup, packing, pii, quality,
    ranked_search, top_k, toxicity, vector_codes,
)
from firmlens.llm.text_arrays import blocks, sums
from firmlens.session import materialize
from firmlens.sources.tables import read_table


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of the text they decode to."""
    shared = spark.sparkContext.broadcast(Path(tokenizer_file()).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = bpe.vocabulary(shared.value)
        for part, ids, at in bpe.encoded_blocks(batches, words):
            own = [ids[a:b] for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(x) for x in own], pa.int64()),
                pa.array([hashlib.sha256(x.astype("<u4")).hexdigest() for x in own], pa.string()),
                pa.array([hashlib.sha256(words.decode(x).encode()).hexdigest() for x in own],
                         pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return read_table(spark, folder, "documents").select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_dup.near_duplicates(read_table(spark, folder, "documents"), width=3, similarity=85)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack(packing.cut_pieces(read_table(spark, folder, "documents"), tokenizer_file()))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every vector whose id is divisible by 50, among all other vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Turns and trained texts of every conversation as read back from its training examples."""
    examples = chat.format_conversations(conversations).withColumn(
        "trained", F.struct("n_turns", chat.trained_text().alias("text")))
    read = examples.groupBy("conv_id").agg(
        chat.read_turns(F.max_by("text", "n_turns")).alias("turns"),
        F.array_join(F.transform(F.sort_array(F.collect_list("trained")), lambda t: t["text"]), "")
        .alias("trained"), F.sum(F.length("text")).alias("formatted_chars"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")


def _remainder(modulus: int) -> Column:
    """The CRC-32 of the document's id as text, modulo ``modulus``: splits off held-out documents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(_remainder(5) != 0)
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the later copies of passages of 50 words or more."""
    return line_dedup.delete_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "removed_lines", "text")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a word model and a unigram model of the other documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = language_model.train(docs.filter(_remainder(7) != 2), language_model.word_events)
    train_tokens = model.tokens + model.ends
    kinds = model.distinct + (model.ends > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                contexts, symbols, which, first = model.events(part)
                score, n = language_model.score_block(model, part)
                # A word is the context of the next token, so its total as a context is its count.
                count, = model.look_up(model.pairs, "context", symbols, "total")
                count[symbols == language_model.END] = model.ends
                base = np.log10((count + 1) / (train_tokens + kinds + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n), pa.array(sums((count > 0)[which], first)),
                     pa.array(sums(base[which], first)), pa.array(score)],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.mapInArrow(run, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, "
                           "score double").select(
        "doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    return quality.judge(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "perplexity")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The spans of personal data in every document: those of the rules, and all."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tagger = pii.train(docs)

    def written(spans: list[pii.Span]) -> str:
        return ",".join(f"{pii.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                found = pii.find_spans([t or "" for t in part.column("text").to_pylist()], tagger)
                counts = [pa.array([sum(s[1] == kind for s in base) for base, _ in found], pa.int64())
                          for kind in range(len(pii.KINDS))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *counts,
                     pa.array([hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found]),
                     pa.array([written(spans) for _, spans in found], pa.string())],
                    ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return docs.mapInArrow(run, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, "
                           "n_phone bigint, base_sha256 string, spans string")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses and rights statements of every document, and where the best-known phrases stand."""
    found = license_scan.scan(read_table(spark, folder, "documents"))
    phrases, labels = F.col("phrases.label"), F.col("detections.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(phrases)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(phrases, labels)), ",").alias("labels"),
        # A phrase alone is weaker evidence than any notice.
        F.greatest(F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)),
                   F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)).alias("score"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=50)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code and its error, the error of all vectors with its label, and the codebooks' digest."""
    coded, codebooks = vector_codes.compress(read_table(spark, folder, "embeddings"))
    # Null is a label of its own.
    coded = materialize(coded.withColumn("label", F.coalesce(
        F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum(F.col("error").cast("decimal(38,0)")).alias("total"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return lookup_join(coded, totals, "label", "_label").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error",
        F.least("total", F.lit(vector_codes.MAX_ERROR)).cast("bigint").alias("label_error"),
        F.lit(digest).alias("codebooks_sha256"))
