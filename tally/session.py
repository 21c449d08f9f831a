"""Session helpers: a configured builder for command-line runs and a shared work folder.

Jobs that cut lineage, keep stream checkpoints or stage intermediate tables
write under the folder the cluster names in ``spark.checkpoint.dir``.  On a
cluster that setting must point at shared storage; only a local session with
no setting gets a private temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tally", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session tuned for these jobs; the master comes from spark-submit unless given.

    Adaptive execution coalesces small shuffles and splits skewed joins, and
    stream state lives in RocksDB so running counts over large vocabularies
    spill to local disk instead of the executor heap.  Adaptive execution can
    merge shuffle partitions but not split them, so for large inputs pass
    ``shuffle_partitions`` of about the shuffled bytes / 128 MB; small
    stages are then coalesced to 128 MB targets.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(128 * 1024 * 1024))
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up only for local sessions without one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "checkpoints and staged tables survive the loss of an executor"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tally-"))
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tally-work/{name}-{uuid.uuid4().hex[:12]}"


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the checkpoint root and read it back.

    This cuts the lineage, survives lost executors, gives the planner true sizes, and
    leaves both sides of a later join as plain shuffles, which adaptive execution can
    split where a key is hot.  The write's shuffle files are freed as soon as it ends, so a job
    of many steps holds those of one step at a time.  The folder is deleted when the session's JVM ends.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
