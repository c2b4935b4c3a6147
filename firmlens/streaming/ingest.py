"""Continuous validation of landing lines with Structured Streaming.

Delivered files land in one folder as Parquet with (line_id, file_name, line). A streaming query
reads the folder as an append-only source; every micro-batch is width-validated per source folder,
change lines get their date repair, and the rows are written to one clean table per source plus a
quarantine table for rejected lines.

Exactly-once: each micro-batch writes its rows into folders named by its batch id with overwrite
mode. The file source replays a batch with the same files after a failure, so a replay rewrites the
same rows instead of adding copies; the checkpoint records which files are done, so a restart
resumes with the files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from firmlens.operators.cleaning import quarantine_bad_lines, validate_lines
from firmlens.sources.tables import LANDING_LAYOUTS

LANDING_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line", StringType()),
])


def clean_lines(batch: DataFrame, source: str) -> DataFrame:
    """(line_id, source, fields) for the lines of one source folder that pass validation."""
    columns = LANDING_LAYOUTS[source]
    valid = validate_lines(batch, source)
    return valid.select("line_id", F.lit(source).alias("source"),
                        F.array(*[F.col(c) for c in columns]).alias("fields"))


def _write_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for source in LANDING_LAYOUTS:
                clean_lines(batch, source).write.mode("overwrite").parquet(
                    f"{output}/clean/{source}/batch_id={batch_id}")
            quarantine_bad_lines(batch).write.mode("overwrite").parquet(
                f"{output}/quarantine/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


def start_landing_ingest(spark: SparkSession, landing_folder: str, output: str,
                         checkpoint: str | None = None, available_now: bool = True,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Start validating the landing folder into ``output``; resumes from ``checkpoint``.

    With ``available_now`` the query processes every file present and stops; otherwise it keeps
    watching the folder.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(landing_folder).writeStream
              .foreachBatch(_write_batch(output))
              .option("checkpointLocation", checkpoint or f"{output}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_clean_lines(spark: SparkSession, output: str) -> DataFrame:
    """Every validated line written so far: (line_id, source, fields)."""
    tables = [spark.read.parquet(f"{output}/clean/{source}").select("line_id", "source", "fields")
              for source in LANDING_LAYOUTS]
    result = tables[0]
    for table in tables[1:]:
        result = result.unionByName(table)
    return result


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Every rejected line written so far: (line_id, source, fields, expected)."""
    return spark.read.parquet(f"{output}/quarantine").drop("batch_id")
