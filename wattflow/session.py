"""Session settings and shared scratch locations.

Jobs that write intermediate tables or streaming checkpoints put them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only a local-mode
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Readings carry UTC times; make the session render and truncate in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session; a local-mode session without one gets a new folder,
    which is fine because all of its tasks run on this machine.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = path.get() if path.isDefined() else None
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach before running this job"
            )
        path = tempfile.mkdtemp(prefix="wattflow-")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can read."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(where)
    return [status.getPath().getName() for status in found if status.isDirectory()]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(where)


def rename_new(spark: SparkSession, path: str, new: str) -> None:
    """Rename a folder in one step; an error if the new name is taken."""
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(new)
    files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # A folder renamed to one that exists would land inside it.
    if files.exists(target) or not files.rename(source, target):
        raise FileExistsError(new)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one named Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Jobs that run pandas code on executors need it; a deployment that already
    passes the package with ``--py-files`` or installs it on every node is left as is.
    """
    import importlib.util
    import os
    import zipfile

    sc = spark.sparkContext
    key = "spark.wattflow.pyfile"
    if sc.getConf().get(key, None) or getattr(sc, "_wattflow_shipped", False):
        return
    pkg_dir = os.path.dirname(importlib.util.find_spec("wattflow").origin)
    out_dir = tempfile.mkdtemp(prefix="wattflow-pkg-")
    archive = os.path.join(out_dir, "wattflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._wattflow_shipped = True
