"""Small file-system steps on any Hadoop-supported scheme (file, hdfs, s3a, gs).

Spark writes folders of part files; a few outputs need a named single file or
a rename.  These steps run on the driver through the session's Hadoop file
system classes, touch only metadata, and work the same on a laptop and on an
object store.
"""

from __future__ import annotations

import os
import re
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path; a bare or relative name becomes a local absolute path."""
    if "://" not in path and not path.startswith("file:"):
        path = os.path.abspath(path)
    p = _jvm(spark).org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(_conf(spark)).makeQualified(p).toString()


def _fs_and_path(spark: SparkSession, path: str):
    p = _jvm(spark).org.apache.hadoop.fs.Path(qualify(spark, path))
    return p.getFileSystem(_conf(spark)), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def parent(path: str) -> str:
    """Parent folder of a qualified path."""
    return path.rstrip("/").rsplit("/", 1)[0]


def basename(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def rename_replacing(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, replacing a file already at ``dst``."""
    jvm = _jvm(spark)
    s = jvm.org.apache.hadoop.fs.Path(qualify(spark, src))
    d = jvm.org.apache.hadoop.fs.Path(qualify(spark, dst))
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(d.toUri(), _conf(spark))
    rename_opt = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    opts = spark.sparkContext._gateway.new_array(rename_opt, 1)
    opts[0] = rename_opt.OVERWRITE
    fc.rename(s, d, opts)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; false when ``dst`` already exists."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    if fs.exists(d):
        return False
    return bool(fs.rename(s, d))


def touch(spark: SparkSession, path: str) -> None:
    """Set a file's modification time to now."""
    fs, p = _fs_and_path(spark, path)
    fs.setTimes(p, int(time.time() * 1000), -1)


def delete_created(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the calling code created earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, where jobs keep working tables.

    A cluster names it in ``spark.checkpoint.dir``; when a local session has
    none, a fresh temporary folder is made and registered.  On a cluster such a
    folder would differ between machines, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    return root


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the session's checkpoint folder."""
    return f"{work_root(spark)}/ticklens/{name}-{uuid.uuid4().hex[:12]}"
