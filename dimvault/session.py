"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect: UTC, ANSI, AQE on."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("dimvault")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


# Session setting naming the folder for published tables; it may change at run time.
WAREHOUSE_SETTING = "dimvault.warehouse.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for published tables and checkpoints.

    It is ``dimvault.warehouse.dir`` when set, else the folder named by
    ``spark.checkpoint.dir``, so every executor and a restarted driver see
    the same files. Only a local session with neither setting gets a fresh
    folder of its own.
    """
    folder = spark.conf.get(WAREHOUSE_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="dimvault-")
        spark.conf.set(WAREHOUSE_SETTING, folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder.rstrip("/") + "/checkpoints")
    return folder.rstrip("/")


#: Layout of the published tables. Each layout has folders of its own, so older tables are never misread.
LAYOUT = 3


def warehouse_root(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one job's published tables for one staging source.

    The same job over the same staging folder always maps to the same place,
    which is what lets a rerun skip the batches already committed there.
    """
    tag = hashlib.sha1(f"{LAYOUT}:{source}".encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/dimvault/{job}-{tag}"
