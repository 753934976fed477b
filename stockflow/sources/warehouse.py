"""Where jobs put the tables they write.

The root is taken from the session, in this order: ``stockflow.warehouse.dir``,
then ``spark.checkpoint.dir`` (the shared folder a cluster names for
checkpoints), then ``spark.sql.warehouse.dir``. Each run of a job writes below
its own new folder, so a rerun never overwrites what another run reads.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "stockflow.warehouse.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def warehouse_root(spark: SparkSession) -> str:
    for key in (WAREHOUSE_CONF, "spark.checkpoint.dir", "spark.sql.warehouse.dir"):
        value = _conf(spark, key)
        if value:
            return value.rstrip("/") + ("/stockflow" if key != WAREHOUSE_CONF else "")
    raise RuntimeError("no warehouse, checkpoint or SQL warehouse folder is configured")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_root(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's checkpoint folder; name one below the warehouse only
    when the session has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = _conf(spark, "spark.checkpoint.dir")
    sc.setCheckpointDir(configured or f"{warehouse_root(spark)}/checkpoints")
