"""Where jobs keep the files they write: model bundles, CSV copies, stream checkpoints.

Everything goes under the session's ``spark.checkpoint.dir``, which on a cluster names a
shared folder every executor can reach. Only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def current_session() -> SparkSession:
    """The session active in this thread, else the process's default session.

    ``SparkSession.getActiveSession`` is per thread, so helper threads (for example those that
    save models side by side) fall back to the default session.
    """
    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The folder jobs write under: the session checkpoint folder (set up if needed)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="verselab-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path under the work root that no earlier run has used."""
    return f"{work_root(spark)}/verselab/{purpose}-{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, purpose: str, key: str) -> str:
    """A path under the work root that is the same for the same purpose and key."""
    return f"{work_root(spark)}/verselab/{purpose}/{key}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file (used to record that a folder is complete)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(conf).create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
