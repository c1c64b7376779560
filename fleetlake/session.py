"""Spark session helpers.

Every job in this package works in UTC and writes its outputs, checkpoints and
stream state under one shared folder: the one the cluster names in
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage (HDFS, object store); only a local session without it gets a private
scratch folder, so that tests and laptops work without set-up.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

#: Settings every session of this package wants; a cluster deployment passes them
#: with ``--conf`` instead.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Top-n per device (1440 newest readings) stays a map-side limit.
    "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "fleetlake", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """All calendar arithmetic (hour, date, month) is defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_group_limit(spark: SparkSession, n: int) -> None:
    """Let the optimizer push a per-group top-``n`` below the shuffle."""
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    current = int(spark.conf.get(key, "1000"))
    if current < n:
        spark.conf.set(key, str(n))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for outputs, checkpoints and stream state.

    Read from the session (``spark.checkpoint.dir``).  A local session without it
    gets a fresh scratch folder; a cluster session without it is an error, since
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="fleetlake-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any storage that Spark can read."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote storage."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else os.path.abspath(path)


_SHIPPED: set[str] = set()
#: Python workers get rows in batches of at most about so many bytes, however long texts are.
BATCH_BYTES = "16m"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas functions) and bound their batches.

    A deployment normally passes the package with ``--py-files``; when the
    workers cannot import it, the package is zipped once per application into
    the shared folder and added with ``addPyFile``.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = new_path(spark, "pyfiles")
    local = local_path(target)
    if local is None:
        local = tempfile.mkdtemp(prefix="fleetlake-pyfiles-")
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "fleetlake.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
