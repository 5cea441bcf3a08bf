"""Session-level helpers: where jobs write, and how lineage is cut.

Jobs write their outputs and checkpoints below the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a cluster).
An explicit ``spark.tidepool.output.dir`` setting takes precedence for outputs.
Only a local-mode session without either setting gets a fresh private
folder, because a machine-local folder is never visible to a cluster's
executors.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.tidepool.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session
    without it gets a new private folder; on a cluster it is required.
    """
    sc = spark.sparkContext
    root = _conf(spark, CHECKPOINT_CONF)
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="tidepool-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for the output table ``name`` of a job."""
    root = _conf(spark, OUTPUT_CONF)
    if root is None:
        root = checkpoint_root(spark).rstrip("/") + "/tidepool-output"
    return f"{root.rstrip('/')}/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return it.

    Used before multi-pass algorithms (sampling, iterative fitting) so that
    every pass reads the same rows and a lost executor does not force a
    recomputation of the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """``df`` checkpointed in as many parts for each core, one or more.

    A table file may hold all its rows in one row group, which one task reads,
    and small results are joined into few parts.  The checkpoint keeps the
    optimizer from moving later filters and their costs back before the exchange."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    rounds = max(1, -(-df.rdd.getNumPartitions() // cores))
    return cut_lineage(df.repartition(rounds * cores))
