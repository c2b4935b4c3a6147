"""Loading the registry extracts from the text files they are delivered in.

A delivery lies in one folder per source and batch, such as ``partner/dt=2017-01-05/``. Each source becomes
a table of its valid lines with named fields; lines of another width go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions.text import split_fields, starts_like_dashed_date
from firmlens.operators.cleaning import repair_change_columns
from firmlens.session import path_exists
from firmlens.sources.tables import LANDING_LAYOUTS
from firmlens.sources.text import read_lines

BATCH_FOLDER = r"/dt=([^/]*)/[^/]*$"
QUARANTINE = "quarantine"


def read_extract(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """(batch, line, fields) of all text files of one source; batch is NULL outside a dated folder."""
    lines = read_lines(spark, f"{folder}/{source}", recursiveFileLookup="true")
    batch = F.regexp_extract(F.col("_metadata.file_path"), BATCH_FOLDER, 1)
    return lines.select(batch.try_cast("date").alias("batch"), F.col("value").alias("line"),
                        split_fields("value").alias("fields"))


def load_extracts(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Writes the tables of a delivery below ``output`` and returns what each batch held.

    ``output`` must be new. There is a table per delivered source (batch, its fields, and whether the date of
    a change was moved back into place) and the table ``quarantine`` (source, batch, expected, line). Returns
    source, batch, lines, valid, rejected and repaired, counted from the written tables.
    """
    counts = []
    for source, columns in LANDING_LAYOUTS.items():
        if not path_exists(spark, f"{folder}/{source}"):
            continue
        lines, width = read_extract(spark, folder, source), len(columns)
        valid = lines.filter(F.size("fields") == width).select(
            "batch", *[F.col("fields")[i].alias(name) for i, name in enumerate(columns)])
        if source == "changeinfo":
            valid = repair_change_columns(valid.withColumn("repaired", ~starts_like_dashed_date("change_date")))
        else:
            valid = valid.withColumn("repaired", F.lit(False))
        valid.write.parquet(f"{output}/{source}")
        lines.filter(F.size("fields") != width).select(
            F.lit(source).alias("source"), "batch", F.lit(width).alias("expected"), "line").write.mode(
            "append").parquet(f"{output}/{QUARANTINE}")
        counts.append(spark.read.parquet(f"{output}/{source}").select(
            F.lit(source).alias("source"), "batch", F.lit(1).alias("valid"), F.col("repaired").cast("int")))
    if not counts:
        raise FileNotFoundError(f"no folder of {', '.join(LANDING_LAYOUTS)} in {folder}")
    rows = spark.read.parquet(f"{output}/{QUARANTINE}").select(
        "source", "batch", F.lit(0).alias("valid"), F.lit(0).alias("repaired"))
    for more in counts:
        rows = rows.unionByName(more)
    return rows.groupBy("source", "batch").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("valid").alias("valid"),
        (F.count(F.lit(1)) - F.sum("valid")).alias("rejected"), F.sum("repaired").alias("repaired"))
