"""Session settings the library relies on, and where jobs may write intermediate output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct results: wall-clock times are handled as UTC, and the
# adaptive planner may re-plan joins and aggregations from runtime sizes (broadcast only when a
# side is measured small, split skewed partitions, coalesce tiny ones).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``REQUIRED_CONF`` to a session handed in by the caller."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). When it is
    unset and Spark runs in local mode (one machine, as in tests), a fresh folder is created
    and set; on a cluster an unset folder is an error, since a machine-local folder would not
    be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="tessera-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the checkpoint root for one job's intermediate output."""
    return f"{checkpoint_root(spark)}/tessera/{name}/{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    """Join path segments with '/', keeping URI schemes such as ``hdfs://`` intact."""
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return join_path(folder, name if name.endswith(".parquet") else f"{name}.parquet")
