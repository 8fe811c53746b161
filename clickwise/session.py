"""Where jobs keep intermediate and output files.

Jobs that write (lake ingest, report exports, checkpoints of streams) place
their files under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder, and it is then registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if value:
        return value
    try:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            return jdir.get()
    except Exception:
        pass
    return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job files, from ``spark.checkpoint.dir``."""
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="clickwise-")
    spark.sparkContext.setCheckpointDir(root)
    return _configured_checkpoint_dir(spark) or root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` unless it exists, on whatever file system it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)


def complete_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Name and path of each folder in ``root`` that a finished write left."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = [status.getPath().getParent() for status in found or []]
    return {folder.getName(): folder.toString() for folder in folders}


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, or no rows if nothing was written to ``path`` yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this job created earlier in the same run
    (a path returned by ``scratch_dir``); never call it on a caller's path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(conf).delete(target, True)
