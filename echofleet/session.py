"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "echofleet",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, AQE, Arrow."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables and checkpoints there so that every executor can
    read them and lost executors do not lose work. When the setting is absent
    on a local master, a fresh folder is made; on a cluster that would be a
    machine-local folder, so it is an error instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="echofleet-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


WAREHOUSE_SETTING = "echofleet.warehouse.dir"


def run_folder(spark: SparkSession, landing_dir: str) -> str:
    """Work folder for one landing folder.

    With ``echofleet.warehouse.dir`` set, the folder lives there and persists
    across applications, so daily runs append to the same warehouse. Without
    it, the folder belongs to this application under the shared checkpoint
    folder: jobs of one application share what earlier jobs loaded, and the
    next application starts afresh.
    """
    digest = hashlib.sha1(os.path.abspath(landing_dir).encode("utf-8")).hexdigest()[:12]
    root = spark.conf.get(WAREHOUSE_SETTING, None)
    if root:
        return f"{root.rstrip('/')}/{digest}"
    app = spark.sparkContext.applicationId
    return f"{shared_dir(spark)}/echofleet/{app}/{digest}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Operators with Python code (pandas UDFs, mapInPandas) are pickled by
    reference to their module, so executors must import ``echofleet``. The
    package is zipped in memory once per application, written to the shared
    folder and added with ``addPyFile``; deployments that install the
    package on every node can skip this.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    target = f"{shared_dir(spark)}/echofleet/{app}/echofleet.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
