"""Shared working folders and namespaces for jobs that write intermediate or output tables.

Jobs place what they write under the folder named by ``spark.checkpoint.dir``,
which a cluster points at shared storage. Each call takes a fresh sub-folder, so
concurrent runs never touch each other's files.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset in local mode, where every task runs on this machine, a
    new local folder becomes the checkpoint directory. On a cluster an unset
    directory is an error: a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farebox-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the shared root."""
    return f"{shared_root(spark)}/farebox-{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A fresh folder under the shared root, deleted with what was written there when the block ends."""
    folder = new_folder(spark, label)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be handed to embedded libraries."""
    return re.sub(r"^file:(//)?", "", path) if path.startswith("file:") else path


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a namespace (database) if it is missing and return its name.

    With ``location`` its managed tables live under that folder.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}`{loc}")
    return name


def new_namespace(spark: SparkSession, label: str) -> str:
    """Create a fresh namespace whose tables live in a new folder under the shared root."""
    name = f"farebox_{label}_{uuid.uuid4().hex[:10]}"
    return create_namespace(spark, name, new_folder(spark, label) + "/warehouse")


def target_namespace(spark: SparkSession, label: str, namespace: str | None = None) -> str:
    """The caller's ``namespace``, created if missing, so that a rerun replaces its tables; a fresh one without a name."""
    return create_namespace(spark, namespace) if namespace else new_namespace(spark, label)
