"""Spark session settings for claim analytics jobs.

The jobs are plain DataFrame plans, so the only settings that matter are the
ones that shape shuffles and time handling: a UTC session time zone (every
calendar-day count is taken in UTC), adaptive query execution (runtime
broadcast decisions, partition coalescing and skew-join splitting) and a
reliable checkpoint folder for the iterative and incremental jobs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle partitions to the advisory size rather than keeping every core busy
    # with tiny tasks; splits skewed join partitions above the same size. Shuffled rows take
    # about eight times their compressed size when sorted or hashed: 256 MB a task here.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def shuffle_partitions_for(shuffle_bytes: int, partition_bytes: int = 32 * 1024 ** 2) -> int:
    """Initial shuffle partitions for a stage moving ``shuffle_bytes``.

    Adaptive execution only coalesces partitions, never splits a non-skewed
    one, so the initial number must be large enough for the biggest shuffle:
    at 100 TB of log data that is in the order of 10^5 to 10^6 partitions.
    """
    return max(1, -(-int(shuffle_bytes) // int(partition_bytes)))


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "claimlens") -> SparkSession:
    """A local session for development and tests, with the UI switched off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A session without the setting gets a fresh temporary folder only when its
    executors run on this machine (a local master). On a cluster they could not
    read it, so the missing setting is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="claimlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one job run's tables."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return folder.removeprefix("file://") if folder.startswith("file:///") else folder
