"""Session helpers: a sensible local session and the shared scratch folder."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "kasaflow") -> SparkSession:
    """A local session tuned like the cluster one: AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir``).  A
    local session that names none gets one below its warehouse folder; on a
    cluster that folder may be local to each machine, so there the setting is
    required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_kasaflow_checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the scratch root for one run."""
    return f"{scratch_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


# Folders written by materialize() and DataFrames kept by keep() inside an
# open scratch_scope, innermost last.
_SCOPES: list[list] = []


def keep(df: DataFrame) -> DataFrame:
    """Keeps ``df`` once computed (memory, spilling to local disk).

    Lost blocks are recomputed from the plan.  Inside :func:`scratch_scope`
    the copy is released when the scope ends.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if _SCOPES:
        _SCOPES[-1].append(kept)
    return kept


@contextlib.contextmanager
def _without_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Queries that are made in this block remove their shuffle files as soon as they have ended."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Cuts the lineage so later passes see exactly the same rows (needed where
    a plan holds sampled range bounds or partition-dependent ids) and so a
    lost executor recomputes from stored files rather than from the start.
    The shuffle files that led to it are removed at once.
    Inside :func:`scratch_scope` the folder is removed when the scope ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    with _without_shuffle_files(spark):
        df.select("*").write.mode("errorifexists").parquet(path)
    if _SCOPES:
        _SCOPES[-1].append(path)
    return spark.read.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so lost executors cost no recomputation.

    The shuffle files that led to it are removed at once.  Spark removes the stored files with the DataFrame if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    spark = df.sparkSession
    scratch_root(spark)
    with _without_shuffle_files(spark):
        return df.select("*").checkpoint()  # a DataFrame takes this setting when it is made


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Removes the intermediate tables this block stored (and releases the
    DataFrames it kept) once it ends.

    Use around a job whose results are written elsewhere; DataFrames read
    from those intermediates must not be used after the block.
    """
    made: list[str] = []
    _SCOPES.append(made)
    try:
        yield made
    finally:
        _SCOPES.pop()
        for item in made:
            if isinstance(item, DataFrame):
                item.unpersist()
            else:
                _delete(spark, item)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))
