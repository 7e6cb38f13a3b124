"""Session settings and the shared working folder.

Jobs that write (Parquet copies, stream checkpoints, lineage cuts) work under
the cluster's shared checkpoint folder, `spark.checkpoint.dir`. Only a
local-mode session without one gets a fresh private folder; on a cluster a
missing setting is an error, because a machine-local folder would not be seen
by the executors nor survive their loss.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream dedup keeps every distinct row as state: keep it in RocksDB on
    # local disk (checkpointed to the shared folder), not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "tidyrent", shuffle_partitions: int | None = None,
                  **extra: str) -> SparkSession:
    """A session with the settings above. The master and the number of shuffle
    partitions are those of spark-submit or Spark's own unless given."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if possible."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # setCheckpointDir appends a random sub-folder; use its parent.
        return os.path.dirname(root.rstrip("/"))
    conf_root = spark.conf.get("spark.checkpoint.dir", None)
    if conf_root:
        sc.setCheckpointDir(conf_root)
        return conf_root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    root = tempfile.mkdtemp(prefix="tidyrent-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job under the shared folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor
    (needed where Python runs inside tasks, e.g. the workbook decoder)."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="tidyrent-pkg-"), "tidyrent"),
        "zip",
        root_dir=os.path.dirname(package_dir),
        base_dir=os.path.basename(package_dir),
    )
    sc.addPyFile(archive)
    _SHIPPED.add(key)
