"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: AQE re-plans joins and coalesces partitions at
# runtime, skew-join splitting guards against a hot key, and the UTC zone makes
# dates printed from timestamps agree with the UTC month labels.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Rows in an Arrow batch where rows hold whole texts.
BATCH_ROWS = 2_000


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "zonemetrics") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("ZONEMETRICS_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  Only when it is unset in
    a local session is a fresh temporary folder created and used.
    """
    context = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not shared:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
        shared = tempfile.mkdtemp(prefix="zonemetrics-ckpt-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared)
    return shared


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored once as Parquet in the shared checkpoint folder and read back.

    Cuts the lineage and spares later steps the recomputation; the files
    outlive any executor.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(operator: Callable[..., Any]) -> Callable[..., Any]:
    """``operator``, whose first argument is a DataFrame, with at most ``BATCH_ROWS`` rows in each Arrow batch of the jobs it runs.

    A batch is held several times over, by Spark and by Python.  With Spark's
    usual ten thousand whole texts this takes much of an executor's memory,
    which is not given back.  The session's setting is put back afterwards.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"

    @functools.wraps(operator)
    def run(docs: DataFrame, *args: Any, **kwargs: Any) -> Any:
        conf = docs.sparkSession.conf
        before = conf.get(setting)
        if not 0 < int(before) <= BATCH_ROWS:
            conf.set(setting, str(BATCH_ROWS))
        try:
            return operator(docs, *args, **kwargs)
        finally:
            conf.set(setting, before)

    return run
