"""Spark session settings and shared working folders.

The jobs are written for a cluster: adaptive execution re-plans joins and
partition counts at run time, skewed join partitions are split, and every
intermediate result that is written goes to the shared folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings every job relies on; all of them can be changed on a
# live session.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Keeps the state of streams on disk, so it may outgrow an executor's memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Batches sent to Python end at this size, so long texts can't fill a task's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

OUTPUT_DIR_SETTING = "regshift.output.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "regshift",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster the master and resources come from ``spark-submit``; this
    helper is for local runs and tests.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**RUNTIME_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_settings(spark)
    return spark


def apply_runtime_settings(spark: SparkSession) -> None:
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    Uses the folder the session already names. Only a local session without
    one gets a fresh temporary folder; a cluster session must name a shared
    folder, because a machine-local path would vanish with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="regshift-ckpt-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) "
            "that every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their reports and target tables."""
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/regshift-output"


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path for one run of one job."""
    return f"{output_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    This cuts its lineage: a lost executor costs no earlier step again. Unlike
    a checkpoint, the rows read back bring no derived constraints along, which
    would slow the planning of loops that join their own results.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/saved-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
