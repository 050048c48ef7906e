"""Session-level helpers: the shared work folder for outputs and checkpoints."""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_DIRS: dict[int, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder where jobs write tables, models and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``, read from the session, or
    else the folder given to ``setCheckpointDir``.  Only a local session
    without either gets a private folder, once per application; a session on a
    cluster then gets a ``RuntimeError``, as its executors could not see it.
    """
    sc = spark.sparkContext
    current = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    current = current or sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(f"{_CHECKPOINT_KEY} must name a folder that all executors share")
        key = id(sc)
        if key not in _LOCAL_DIRS:
            _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="lendspark-")
        current = _LOCAL_DIRS[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current


def parallelism(spark: SparkSession) -> int:
    """Partitions for CPU-heavy per-row stages: the session's shuffle partition count."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def output_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """A folder under :func:`work_dir` that is specific to the data folder ``root``."""
    tag = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
    return os.path.join(work_dir(spark), "lendspark", tag, *parts)


_SHIPPED: set[int] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Stages that run Python need the package on the workers.  Once per
    application it is zipped in memory, written to the work folder through
    Spark's file system layer (any store that Spark can write) and added with
    ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(package.rglob("*")):
            if file.suffix in (".py", ".sql"):
                archive.write(file, file.relative_to(package.parent))
    target = f"{work_dir(spark)}/lendspark-code/lendspark-{sc.applicationId}.zip"
    path = sc._jvm.org.apache.hadoop.fs.Path(target)
    system = path.getFileSystem(sc._jsc.hadoopConfiguration())
    stream = system.create(path, True)
    try:
        stream.write(bytearray(packed.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(system.makeQualified(path).toString())
    _SHIPPED.add(id(sc))
