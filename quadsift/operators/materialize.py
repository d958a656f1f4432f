"""Cutting lineage, stored job state, and measuring intermediate results.

Iterative jobs (link rank, connected components) write their per-round
tables to the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir`` or set on the SparkContext; incremental and
streaming jobs keep their state in folders under it.  Checkpointed data is
reliable: a lost executor does not force recomputation from the raw corpus.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when none is configured.

    A session running in local mode (one machine, so its disk is shared by
    every task) without one gets a fresh folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and spark.sparkContext.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="quadsift-checkpoints-")
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for a job's stored state, under the shared checkpoint folder."""
    base = require_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def require_checkpoint_dir(spark: SparkSession) -> str:
    d = checkpoint_dir(spark)
    if d is None:
        raise RuntimeError(
            "this job cuts lineage between iterations; set spark.checkpoint.dir "
            "(a folder every executor can reach) or SparkContext.setCheckpointDir"
        )
    return d


def string_bytes(df: DataFrame, column: str) -> tuple[int, int]:
    """Row count and total UTF-8 bytes of one string column."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length(column)).alias("b")).first()
    return int(row["n"] or 0), int(row["b"] or 0)
