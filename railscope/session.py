"""Session helpers: a tuned builder and the shared working folder.

Jobs that must write (checkpoints, cleansed tables, stream state) work under
the folder named by ``spark.checkpoint.dir``.  On a cluster that is a shared
file system; only a local session without one gets a private temporary
folder.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app: str = "railscope", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, rocksdb_state: bool = False) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``shuffle_partitions`` is an upper bound: adaptive execution coalesces
    small partitions at run time and splits skewed join partitions.
    ``rocksdb_state`` keeps streaming state in RocksDB on local disk instead
    of the JVM heap, for live reports with millions of keys.
    """
    b = (SparkSession.builder.appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if rocksdb_state:
        b = b.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir``; a local session without one gets a
    fresh temporary folder, a cluster session without one is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="railscope-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/railscope/{name}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Operators that run Python on executors (pandas UDFs, partition writers)
    call this.  The package is zipped once per application and added with
    ``addPyFile``; Spark copies it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="railscope-pkg-")) / "railscope.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for f in sorted(package.rglob("*")):
            if f.is_file() and "__pycache__" not in f.parts:
                z.write(f, f.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _SHIPPED.add(app)
