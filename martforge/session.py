"""Session helpers: time zone, shared work folder, run folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_APP_SUBDIR = "martforge"


def use_utc(spark: SparkSession) -> None:
    """All timestamps in this library are UTC wall-clock values (timestamp_ntz).

    Parsing with offsets and formatting day keys depends on the session zone, so
    every job pins it to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach
    (HDFS, object store). When it is unset on a local master a fresh temporary
    folder is used instead; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS or an object store) before running warehouse jobs"
            )
        root = tempfile.mkdtemp(prefix="martforge-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one job run."""
    return f"{shared_root(spark).rstrip('/')}/{_APP_SUBDIR}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new folder under the shared root for working files that must not outlive the step."""
    folder = run_folder(spark, purpose)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
