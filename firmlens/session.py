"""Session helpers: a local session for tests and the CLI, and the shared work folder.

Every table a job writes, and every checkpoint, lives under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be shared storage (HDFS, S3, ...), so the
library never invents one there. Only a local-mode session without the setting gets a private
temporary folder, which is what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that make the plans behave at scale: adaptive execution re-plans joins at runtime,
# splits skewed partitions and coalesces small ones.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, app_name: str = "firmlens", shuffle_partitions: int | None = None,
                  memory: str = "8g") -> SparkSession:
    """A local session for tests and small runs; the web UI stays off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    )
    for key, value in ADAPTIVE_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from the session. Only a local-mode session without one gets a fresh temporary
    folder; a cluster session without one is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmlens-checkpoints-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's written tables inside the session's shared checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured.rstrip("/")
    else:
        # getCheckpointDir() is the application's own sub-folder; its parent is the named folder.
        root = ensure_checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]
    return f"{root}/firmlens-{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path, or None for remote storage."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


def _file_system(spark: SparkSession, path: str):
    """The path and its file system, whatever storage that is."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder; storage that can't be reached raises its error."""
    folder, files = _file_system(spark, path)
    return files.exists(folder)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet into a fresh folder of the shared checkpoint folder; read it back.

    This cuts the lineage like ``DataFrame.checkpoint()``, which however runs the plan twice (once
    for its job and again to save the partitions). The read-back table has no lineage, so a lost
    executor re-reads files instead of recomputing the history of an iteration.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


class WrittenState:
    """The state of an iteration, written each round by ``replace``, which deletes the round before.

    Only tables that this object wrote itself are deleted. So an iteration needs room for two rounds, not
    for all, and nothing may read an older round later.
    """

    def __init__(self, label: str):
        self._label = label
        self._path: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        before, self._path = self._path, new_work_folder(spark, self._label)
        df.write.parquet(self._path)
        if before:
            folder, files = _file_system(spark, before)
            files.delete(folder, True)
        return spark.read.parquet(self._path)
