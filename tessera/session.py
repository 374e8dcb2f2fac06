"""Session helpers: a sensible local session for tests and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "tessera", cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the settings the library assumes: UTC, ANSI, AQE, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")

    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage that every executor reaches, so it is read from the
    session and required. Only a local-mode session without one (a test) gets a private folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and scratch tables")
        root = tempfile.mkdtemp(prefix="tessera-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint root, for one run's written tables or streams."""
    return f"{checkpoint_root(spark)}/tessera-{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has cores.

    Large inputs already arrive in many file splits and are returned as they are, with no
    shuffle. A tiny input held in one row group would otherwise run as one task, so only then
    is it redistributed round-robin before the per-row work.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


#: Shuffle tasks for every split of a scan, and the most of them that are worth their overhead.
TASKS_PER_SPLIT, MOST_TASKS = 8, 4_000


def shuffle_tasks(scan: DataFrame) -> int:
    """A number of shuffle partitions that grows with ``scan``, so that the memory of one task does not.

    A number given to ``repartition`` is kept, while Spark merges the partitions of its own
    shuffles up to a size at which a hash table of short rows takes hundreds of megabytes.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return max(cores, min(TASKS_PER_SPLIT * scan.rdd.getNumPartitions(), MOST_TASKS))
