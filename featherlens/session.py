"""Session helpers: a sensible local session for tests and a shared work folder for intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_CHECKPOINTS: dict[int, str] = {}


def local_session(app_name: str = "featherlens", cores: int = 4, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with AQE on, UTC time and the web UI off (for tests and trial runs)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Image bytes travel to Python in Arrow batches; bound a batch by bytes as well as by rows.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 << 20))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    On a cluster the setting must be present, because intermediate tables have to survive the loss of
    an executor. Only a local-mode session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)")
    key = id(sc)
    if key not in _LOCAL_CHECKPOINTS:
        _LOCAL_CHECKPOINTS[key] = tempfile.mkdtemp(prefix="featherlens-ckpt-")
    sc.setCheckpointDir(_LOCAL_CHECKPOINTS[key])
    return sc.getCheckpointDir() or _LOCAL_CHECKPOINTS[key]


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's stored tables."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/featherlens-work/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def local_fs_path(path: str) -> str:
    """Strip a file: scheme so Python file APIs can use a path Spark reported."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Operators that run Python in tasks call this before building their plan. If the package is already
    installed on the workers nothing needs shipping, but adding the zip is harmless.
    """
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="featherlens-pyfiles-")
    archive = os.path.join(out_dir, "featherlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def stored(df, name: str):
    """Write `df` as a Parquet table in the shared work folder and return it read back.

    Used where a result is read by several later passes: the passes read the stored table instead of
    recomputing its lineage, and a lost executor costs only the tasks that read it.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
