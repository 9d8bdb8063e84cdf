"""Session helpers: a local session for tests and benchmarks, and the shared
work folder that jobs write intermediate tables and stream state to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "pelage") -> SparkSession:
    """A local session tuned for small inputs (tests, laptops, benchmarks).

    On a cluster, build the session from the cluster's own settings instead;
    the jobs only rely on AQE and on ``spark.checkpoint.dir`` being shared.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2048")
        .config("spark.driver.memory", "8g")
        .config("spark.python.worker.reuse", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir``, or else from the checkpoint
    directory the caller has set on the context. Only a local-mode session
    with neither gets a private folder of its own, as in tests.
    """
    sc = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder all executors share")
    folder = tempfile.mkdtemp(prefix="pelage-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    Works in any session: the folder is set first when nobody has set one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared checkpoint folder for tables a job writes.

    With ``fresh`` the name gets a unique suffix, so repeated or concurrent
    runs never read each other's output.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = "/".join([root, "pelage", *parts])
    if fresh:
        path = f"{path}-{uuid.uuid4().hex[:12]}"
    return path


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Arrow and pandas stages run library functions in worker processes. An
    installed package is already importable there; one run from a source
    tree is zipped, written to the shared checkpoint folder and added with
    ``addPyFile``, so executors fetch it like any other job file.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    if os.sep + "site-packages" + os.sep in pkg_dir + os.sep:
        return
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    target = work_dir(spark, "lib", fresh=True) + "/pelage.zip"
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    out = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(hpath, False)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
