"""Session settings and shared locations.

The library never creates or reconfigures a session on its own: callers pass
one in. ``recommended_conf`` lists the settings the jobs are designed for, and
``scratch_dir`` finds the shared folder used to cut lineage and to keep
streaming progress.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for. Adaptive execution re-plans joins at run
# time (broadcast only once a side's measured size is small), coalesces small
# shuffle partitions and splits skewed ones (one product holds about a tenth of
# all reviews).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Return the settings the jobs are designed for.

    ``shuffle_partitions`` should be sized so one partition of the largest
    shuffle fits comfortably in executor memory (roughly input bytes / 128 MB);
    adaptive execution coalesces the rest.
    """
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data.

    The cluster's ``spark.checkpoint.dir``. A local session may leave it unset
    and gets a folder beside its warehouse; on a cluster that folder could lie
    on one machine, so the setting is required there.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_reviewhouse"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run.

    Each call returns a path that did not exist before, so runs never clear or
    overwrite each other's files.
    """
    return f"{shared_root(spark)}/reviewhouse/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialise ``df`` durably and return a DataFrame reading it back.

    Uses ``checkpoint()`` when the session has a checkpoint folder, else writes
    a Parquet table under the shared root. Either survives the loss of the
    executors that computed it, unlike a local checkpoint.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
