"""Session helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``; when the
    session names none, a ``_checkpoints`` folder inside the session's
    warehouse directory (the shared table storage) is used.  It is also
    registered as the SparkContext checkpoint directory, so
    ``DataFrame.checkpoint()`` can cut long lineages.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        warehouse = spark.conf.get(WAREHOUSE_CONF)
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one job's intermediate tables."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
