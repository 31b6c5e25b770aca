"""Session settings and the shared work folder.

Jobs that persist intermediate tables, stream checkpoints or sinks write
below the folder named by ``spark.checkpoint.dir``, which on a cluster is
shared storage visible to every executor.  The library never invents a
machine-local folder: callers (or tests) set the option when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SHARED_DIR_CONF = "spark.checkpoint.dir"

#: Settings the jobs are written for: UTC timestamps, adaptive execution
#: (runtime broadcast decisions from measured sizes, skew splitting and
#: partition coalescing) and Arrow transfer for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared work folder: ``spark.checkpoint.dir``, or the folder
    given to ``SparkContext.setCheckpointDir``."""
    sc = spark.sparkContext
    value = sc.getConf().get(SHARED_DIR_CONF, None)
    if not value:
        chosen = sc._jsc.sc().getCheckpointDir()
        value = chosen.get() if chosen.isDefined() else None
    if not value:
        raise RuntimeError(
            f"{SHARED_DIR_CONF} is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that write intermediate tables or stream checkpoints")
    return value.rstrip("/")


def has_shared_dir(spark: SparkSession) -> bool:
    try:
        shared_dir(spark)
        return True
    except RuntimeError:
        return False


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared work folder for one run of ``job``."""
    return f"{shared_dir(spark)}/ledgerflow/{job}-{uuid.uuid4().hex[:12]}"
