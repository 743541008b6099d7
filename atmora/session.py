"""Session helpers: where shared intermediate data lives.

Jobs that cut lineage or keep state write under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).  The library never picks a
machine-local folder itself; callers that run without a configured folder
(tests, a laptop) set one before calling.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session."""
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return checkpoint_root(spark)
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to find; its own
        # scratch folder is as shared as it gets.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="atmora-checkpoints-"))
        return checkpoint_root(spark)
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/atmora-{name}-{uuid.uuid4().hex[:12]}"


def store_root(spark: SparkSession) -> str:
    """Default root of the layered store (landing, bronze, silver, gold).

    ``atmora.store.root`` wins when set; otherwise the store lives in the shared
    checkpoint folder so that every executor can read what another wrote.
    """
    configured = spark.conf.get("atmora.store.root", None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark).rstrip('/')}/atmora-store"
