"""Where jobs keep what they write.

Layers live under a lake root and lineage is cut with reliable checkpoints, both in the
shared folder the cluster names in ``spark.checkpoint.dir``. A separate lake root can be
given with ``spark.rareflow.lake.dir``. Only a local-mode session without a checkpoint
folder gets a fresh folder of its own; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "spark.rareflow.lake.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rareflow-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """Root folder of the bronze, silver and gold layers."""
    configured = spark.conf.get(LAKE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir")
    if not base:
        base = os.path.dirname(checkpoint_root(spark).rstrip("/"))
    return base.rstrip("/") + "/rareflow-lake"


def lake_for(spark: SparkSession, source: str) -> str:
    """A lake folder dedicated to one input folder, so inputs never share outputs and a rerun
    over the same input replaces what the previous run wrote."""
    name = os.path.basename(source.rstrip("/")) or "input"
    tag = hashlib.sha1(source.encode()).hexdigest()[:8]
    return f"{lake_root(spark)}/{name}-{tag}"


def run_lake(spark: SparkSession, source: str) -> str:
    """A new folder in an input's lake, so that a run never replaces files that results of
    earlier runs still read."""
    return f"{lake_for(spark, source)}/run-{uuid.uuid4().hex[:12]}"
