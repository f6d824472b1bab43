"""Spark session settings and the shared work folder of a job.

Jobs write intermediate and published tables under the folder the cluster
names in ``spark.checkpoint.dir``: it is shared by every executor, so a
lost executor's work can be re-read rather than recomputed. A session
without one (a laptop, a test) gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# coalesces partitions at runtime, and splits skewed join partitions (one
# customer account may hold a large share of all lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, driver_memory: str = "16g", **conf: str
) -> SparkSession:
    """A session with the recommended settings (for local runs and tests).

    In local mode the driver JVM runs every task, so its heap is the
    memory of the whole job.
    """
    # Python workers import this package; put its root on their path.
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [root, *[p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]]
    os.environ["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))
    builder = (
        SparkSession.builder.master(master)
        .appName("shipflow")
        .config("spark.driver.memory", driver_memory)
        .config("spark.executorEnv.PYTHONPATH", os.environ["PYTHONPATH"])
    )
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder for stored stages, models and stream state.

    The configured folder is used itself, not the subfolder that Spark makes
    in it for each session, so that a later session finds what is stored.
    Without one, a local session gets a private folder; a cluster's session
    fails, since its machines don't share one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return f"{configured.rstrip('/')}/shipflow"
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shipflow-"))
    return sc.getCheckpointDir().rstrip("/")


def folder_key(data_dir: str) -> str:
    """A short name for a data folder, so that results of different folders stay apart."""
    return hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:10]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([shared_dir(spark), *parts])


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, never reused."""
    return work_path(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage", *parted_by: str) -> DataFrame:
    """Cut the lineage of a frame that several outputs reuse.

    The rows are written once as Parquet to a fresh folder under the shared
    folder and read back, so later stages read the stored rows, columnar
    and pruned, even if the executors that computed them are lost. With
    ``parted_by``, a filter on these columns reads no other rows.
    """
    path = f"{new_run_path(df.sparkSession, name)}/data"
    df.write.mode("overwrite").partitionBy(*parted_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
