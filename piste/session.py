"""Session helpers: settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: exact decimal and date semantics, a fixed time
# zone, and adaptive execution to size shuffles, split skewed join partitions
# and turn joins with a small side into broadcast joins at run time.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target shuffle partition size after coalescing; set
    # spark.sql.shuffle.partitions high (shuffle bytes / 128 MB or more) on a
    # cluster and let adaptive execution merge small partitions.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Stream state grows with the bookings, so it is kept on disk rather than on the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "piste", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir`` from the session and installs it on the
    SparkContext. Jobs that must cut lineage call this. On a cluster, a
    missing setting is an error rather than a fall-back to a folder on one
    machine; a local-mode session, whose executors share the driver's disk,
    gets a fresh scratch folder instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="piste-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
