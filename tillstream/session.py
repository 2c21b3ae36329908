"""Session construction and the shared work folder.

Jobs that cut lineage or keep streaming checkpoints write under the folder
named by ``spark.checkpoint.dir``. On a cluster that folder is shared storage
(HDFS, object store); the library reads it from the session and never picks a
machine-local folder by itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
"""Whether a query's shuffle files go when it ends, not when the driver next collects garbage."""


def build_session(master: str | None = None, app_name: str = "tillstream",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the operators assume.

    UTC session time (timestamps are instants), ANSI mode on, adaptive query
    execution with skew-join splitting. ``master`` is left to spark-submit when
    None.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the
    SparkContext) and makes sure the context uses it for ``checkpoint()``.
    Raises when neither is set: the caller must name shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tillstream/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df, name: str = "stage"):
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder.

    Cuts lineage (a lost executor recomputes from the written table, not from
    the sources) and fixes any non-deterministic column such as a partition
    number. Unlike ``DataFrame.checkpoint`` it computes the input once. Shuffle
    files that led to the table are removed as soon as it is written.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)  # known, so no file is opened for it
