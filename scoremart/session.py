"""Session settings and the shared work folder.

Jobs that persist intermediate results (hand-off files, warehouse tables,
stream checkpoints, landing folders) put them under a folder on shared
storage. That folder is ``spark.scoremart.work.dir`` when set, else the session's
``spark.checkpoint.dir``, else a folder under the session's SQL warehouse
location; on a cluster all of these are shared storage, never a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from scoremart.sources.fs import full_uri

WORK_DIR_KEY = "spark.scoremart.work.dir"
CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings every job relies on. AQE coalesces the many small shuffle
# partitions of small inputs and splits skewed ones of large inputs; with
# parallelismFirst off it sizes partitions by the advisory size, which is
# what a large cluster wants.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Archive payloads enter Python tasks in Arrow batches; cap each batch's bytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (seen rows, per-key totals) can outgrow memory; keep it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "scoremart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's persisted intermediates."""
    root = spark.conf.get(WORK_DIR_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
        except Exception:
            root = None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} (or {WORK_DIR_KEY}) to a folder on shared storage")
        on_one_machine = spark.conf.get("spark.master", "local").startswith("local")
        if not on_one_machine and full_uri(spark, warehouse).startswith("file:"):
            raise RuntimeError(f"the warehouse folder {warehouse} is local to each machine of the cluster; "
                               f"set {CHECKPOINT_KEY} (or {WORK_DIR_KEY}) to a folder on shared storage")
        root = warehouse.rstrip("/") + "/_scoremart_work"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/scoremart/{purpose}-{uuid.uuid4().hex[:12]}"
