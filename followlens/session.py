"""Session settings and the shared work folder.

Iterative graph jobs cut their lineage with ``DataFrame.checkpoint()`` and
streaming jobs keep their state and output in folders; all of that lives
under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach.  Only a local master, where the local disk *is* shared,
may fall back to a fresh temporary folder when that setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the analyses are tuned for.  AQE re-plans joins from runtime
# sizes (a broadcast only when the materialised side is proven small), splits
# skewed join partitions and coalesces small shuffle partitions towards the
# advisory size.  Streaming state lives in RocksDB, off the JVM heap, with
# changelog checkpoints so a micro-batch uploads only what changed.  Old
# checkpoints of iterative jobs are removed once nothing refers to them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# On a cluster, set the initial shuffle width from the data, not the cores:
# about one partition per 128 MB of the largest shuffle (tens of thousands
# for 100 TB); AQE then coalesces the partitions that turn out small.
CLUSTER_HINTS = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def build_session(
    master: str | None = None, app_name: str = "followlens", cluster: bool = False, **conf
) -> SparkSession:
    """A session with the recommended settings (plus :data:`CLUSTER_HINTS`
    when ``cluster``); extra settings, with ``__`` for dots, win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if cluster:
        settings.update(CLUSTER_HINTS)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``.  When it is unset on a local master a
    fresh temporary folder is taken and registered; on a cluster an unset
    value is an error, since a machine-local folder would not survive the
    loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="followlens-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and return the
    stored copy, whose lineage starts there.

    Used where one intermediate result feeds two parts of a plan that Spark
    would otherwise compute twice (a scalar subquery over an aggregate is not
    reused under adaptive execution).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/followlens/{purpose}-{uuid.uuid4().hex}"
