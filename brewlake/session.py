"""Where a job may write: the shared folder the cluster names in
``spark.checkpoint.dir``.  Jobs never fall back to a machine-local folder."""

from __future__ import annotations

import contextlib
import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if not current:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach (for example an HDFS or object-store path)")
        root = current
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_id() -> str:
    """A run id that sorts by start time: UTC timestamp, then random hex."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}/{new_run_id()}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage: it is written as a Parquet
    table in the shared checkpoint folder and read back, so later jobs (and
    retries after a lost executor) read the table instead of recomputing.
    Used for small intermediate results that several jobs read."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/materialized/{new_run_id()}"
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict):
    """Set SQL settings for the duration of a block, then restore them."""
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
