"""Spark session defaults and the shared folder used to cut lineage."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "wayline", driver_memory: str = "8g") -> SparkSession:
    """Session with the settings the jobs assume: UTC clock, ANSI SQL, AQE on.

    On a cluster, pass the master through ``spark-submit`` and size
    ``spark.sql.shuffle.partitions`` to the data; AQE coalesces small
    partitions and splits skewed join partitions at run time. In local mode
    every task runs inside the driver, so ``driver_memory`` is the heap the
    whole job shares; it only applies when this call starts the JVM.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs write their versioned outputs and lineage cuts below it. Raises
    ``ValueError`` if the session names none: a folder chosen here could be one
    that executors do not share.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/wayline/{job}/{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once under the shared folder and read back, so that each later use reads only the columns it needs."""
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def together(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """The results of independent jobs, run at the same time: the tasks of one use the cores that the last tasks of another leave idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [started.result() for started in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]
