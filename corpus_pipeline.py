"""From raw documents to training sequences.

Toxic documents go, later copies of repeated passages are deleted, one document of each group of
near-duplicates stays, personal data is masked, and what is left is packed into sequences of token ids.
Each stage takes (spark, docs, folder) and works on what the stage before it kept; ``folder`` holds
the tables documents and labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm import line_dedup, near_dup, packing, pii, toxicity
from firmlens.llm.queries import tokenizer_file
from firmlens.session import materialize
from firmlens.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, if there is such a column, counted anew."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on all labels, doesn't reject."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, folder, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of passages; those of which nothing is left are dropped."""
    left = line_dedup.delete_repeated_lines(docs)
    emptied = (F.col("removed_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return _with_length(left.filter(~emptied | F.col("text").isNull()).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates; repeated rows once."""
    kept = near_dup.near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return (docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a mark such as [email] in place of personal data."""
    return _with_length(pii.mask_documents(docs, pii.train(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids as pieces of training sequences."""
    return packing.pack(packing.cut_pieces(docs, tokenizer_file(), keep_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table documents; each stage's result is written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
