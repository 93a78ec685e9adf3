"""Session helpers: a local session for tests and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library expects a cluster to be.

    Adaptive execution re-plans joins and coalesces partitions at run time and
    splits skewed join partitions; the UI stays off.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("saldo")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only if unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder that every
    executor can reach; it is used for checkpoints and for working tables.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = configured or tempfile.mkdtemp(prefix="saldo-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def saved(rows: DataFrame, label: str) -> DataFrame:
    """The same rows, computed once and read back from Parquet files under the shared checkpoint folder.

    For large results that are read several times: the files take a fraction of
    a checkpoint's room, and a later read takes only the columns it needs.
    """
    path = working_root(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def working_root(spark: SparkSession, label: str = "store") -> str:
    """A fresh folder under the shared checkpoint folder for one job's tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/saldo-{label}-{uuid.uuid4().hex[:12]}"
