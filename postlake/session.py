"""Session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the session's
checkpoint folder (``spark.checkpoint.dir``), which on a cluster names shared
storage every executor can reach. The library never falls back to a
machine-local temporary folder: a caller without that setting gets an error.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job session should carry: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion from measured sizes).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # shuffle partitions of about 128 MB after coalescing; splits of the same size on read
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.ui.enabled": "false",
}


def configure(builder, shuffle_partitions: int | None = None, extra: dict[str, str] | None = None):
    """Apply the recommended settings to a ``SparkSession.builder``.

    ``shuffle_partitions`` is the starting number of shuffle partitions before
    adaptive coalescing; size it to the largest shuffle (about input bytes of
    the largest stage / 128 MB), since coalescing can only merge partitions.
    ``extra`` adds or overrides settings.
    """
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return d.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/postlake-{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's own Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that a glob names, in order."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return sorted(f.getPath().toString() for f in found or [])


def remove_work(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`work_path` named and this run has filled."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows`` from a checkpoint with one file for each core.

    A join or aggregation can end in hundreds of tasks with few rows each, and a checkpoint
    writes a file for every task. On a local file system, each file also starts a helper process.
    For tables that are small next to what they are made from.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism).checkpoint()


def release_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps that are over.

    Spark deletes them once the driver has dropped the plans that made them, which
    it otherwise notices half an hour apart. Long jobs that store their steps'
    results call this between steps, so their disk use is that of the largest step.
    """
    # the scheduler holds on to the last job until it gets another
    spark.range(1).count()
    gc.collect()
    spark.sparkContext._jvm.System.gc()
