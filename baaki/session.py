"""Session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from baaki.sources import storage

# Settings every job assumes: UTC day boundaries, adaptive execution with
# skew-join splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "baaki") -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, or from the checkpoint folder already
    set on the context. Only a local-mode session with neither gets a fresh
    folder of its own, which is then set as its checkpoint folder.
    """
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="baaki-")
    sc.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


ROWS_PER_TASK = 250_000


def dealt(rows: DataFrame, by: str, count: int) -> DataFrame:
    """``rows`` partitioned by a column for steps that hold or sort a whole partition.

    The number of partitions follows ``count``, the number of rows, so a task needs no
    more memory when the table grows. Adaptive execution joins partitions by their
    compressed size, which for short rows makes partitions of many millions.
    """
    return rows.repartition(1 + count // ROWS_PER_TASK, by)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The same rows, written to the cluster's shared folder and read from there.

    Later steps start from the files, also after executors are lost.
    """
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Stored tables of a long computation, which are deleted when the ``with`` block ends.

    A table takes the place of the one stored before it under the same label. In
    the block, Spark deletes the shuffle files of each action when the action ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: dict[str, str] = {}

    def __enter__(self) -> Scratch:
        self.before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        return self

    def stored(self, rows: DataFrame, label: str) -> DataFrame:
        """As the function ``stored``, but only for this block."""
        path, older = new_work_dir(self.spark, label), self.made.get(label)
        # These tables are read once or twice, which does not repay building dictionaries.
        rows.write.option("parquet.enable.dictionary", "false").parquet(path)
        self.made[label] = path
        if older:
            storage.remove_folder(self.spark, older)
        return self.spark.read.schema(rows.schema).parquet(path)

    def __exit__(self, *error: object) -> None:
        self.spark.conf.set(SHUFFLE_CLEANUP, self.before)
        for path in self.made.values():
            storage.remove_folder(self.spark, path)
