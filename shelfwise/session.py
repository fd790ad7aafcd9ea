"""Session helpers: a recommended configuration and the shared work folder."""

from __future__ import annotations

import hashlib
import re
import tempfile
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Deduplication keeps one key per distinct review; RocksDB holds that state
#: off the JVM heap and checkpoints it incrementally.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

#: Settings every job here is written for. Adaptive execution re-plans joins at
#: run time (broadcast only when the measured side is small, split skewed
#: partitions, coalesce tiny ones); the UTC zone keeps calendar dates stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    **ROCKSDB_STATE,
}


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL ``settings`` to the session for the length of a ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


#: Layout version of everything saved under the work folder. Saves of another
#: layout sit in another folder, so a resumed run never reads them.
SAVE_LAYOUT = "layout-1"


def work_root(spark: SparkSession) -> str:
    """Shared folder for saved reports, tables, models and stream checkpoints.

    It is the cluster's configured checkpoint folder (``spark.checkpoint.dir``),
    which stays the same across sessions, so a restarted job finds what an
    earlier one saved. (The SparkContext's own checkpoint folder adds a fresh
    subfolder per context and is used only when nothing is configured.)
    Without either, the SQL warehouse folder is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/shelfwise/{SAVE_LAYOUT}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure the session has a checkpoint folder.

    A configured folder (``spark.checkpoint.dir``) is used as it is. Without
    one, a local session gets a temporary folder; on a cluster that folder
    would lie on one machine only, so the setting is required there.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="run-")
    context.setCheckpointDir(root)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there, so
    that a lost executor costs no recomputation of what came before."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` as an absolute URI. A path that names its store stays as given;
    any other is resolved the way Spark's readers resolve it."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*://", path):
        return path.rstrip("/")
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path)).toString().rstrip("/")


def run_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder of one job on one input folder, stable across restarts and
    independent of the working directory for inputs given as URIs."""
    tag = hashlib.sha1(qualified_path(spark, data_dir).encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/{job}/{tag}"
