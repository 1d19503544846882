"""Where jobs keep lineage checkpoints and written outputs.

The cluster names a shared folder in ``spark.checkpoint.dir``; jobs read it
from the session and never fall back to a machine-local folder on a cluster.
Only a local-mode session (tests, a laptop) without the setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.facetflow.outputDir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = _conf(spark, "spark.checkpoint.dir")
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="facetflow-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Root of written outputs: spark.facetflow.outputDir, else under the checkpoint folder."""
    root = _conf(spark, OUTPUT_CONF)
    if root:
        return root.rstrip("/")
    return f"{_conf(spark, 'spark.checkpoint.dir') or ensure_checkpoint_dir(spark)}".rstrip("/") + "/facetflow-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the output root."""
    ensure_checkpoint_dir(spark)
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"
