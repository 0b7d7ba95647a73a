"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at every scale: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and splits skewed join
# partitions; times are read and written without a local time zone.  The
# validation of a 29-field line generates a large method; the JVM does not
# compile methods above 8000 bytes of bytecode, so such stages fall back to
# per-operator code that it does compile.
DEFAULT_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Few flights are delivered twice, so sorting each task's rows before the
    # shuffle, to drop repeats early, costs more than it saves.
    "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (windows, running counts, alert state) lives in RocksDB
    # on local disk, not in the executor heap, and is checkpointed with it.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "aerostat",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the package defaults applied.

    On a cluster, leave ``master`` unset so that spark-submit decides, and size
    ``shuffle_partitions`` so that one partition holds roughly 128-256 MB of
    shuffled data; adaptive execution coalesces the excess.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which
    writes to this folder.  It must be visible to every executor, so it comes
    from ``spark.checkpoint.dir`` or from an earlier ``SparkContext.setCheckpointDir``.
    Only a local session, which has no other executors, gets a temporary one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local") and "cluster" not in sc.master:
        configured = tempfile.mkdtemp(prefix="aerostat-checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared "
            "checkpoint folder"
        )
    sc.setCheckpointDir(configured)
    return configured


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps only read it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet beside the checkpoints, for tables that grow with the flights.

    A checkpoint holds whole rows uncompressed; of these files, later steps read only their columns.
    """
    path = new_folder(df.sparkSession, "saved")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path beside the checkpoints, shared by all executors, that nothing uses yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
