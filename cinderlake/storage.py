"""File-system helpers shared by the jobs.

All paths go through the Hadoop FileSystem of the running session, so the same
code works on local disk, HDFS or object stores. Only paths a job created itself
are ever deleted.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Writer options for tables with thousands of partitions. On a local disk, Hadoop starts a process whenever it sets a
#: file's permissions: several times a file if it also keeps checksum files, once if not. Other file systems ignore them.
MANY_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one that exists)."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file. It appears under its name only once it is complete, and never replaces one."""
    fs, p = _fs_and_path(spark, path)
    part = p.suffix(f".{uuid.uuid4().hex}")
    out = fs.create(part, False)
    out.write(text.encode())
    out.close()
    if fs.exists(p) or not fs.rename(part, p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isFile())


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete a directory tree this run created."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path, as Spark reports file paths."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString())


def workspace(spark: SparkSession, *parts: str) -> str:
    """A fresh directory below the session's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). On a local master with neither set, a private temporary folder
    is created and installed as the checkpoint directory; on a cluster the
    setting is required, because machine-local folders are not shared.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cinderlake jobs")
        base = tempfile.mkdtemp(prefix="cinderlake-")
        spark.sparkContext.setCheckpointDir(base)
    base = base.rstrip("/")
    return "/".join([base, "cinderlake", *parts, uuid.uuid4().hex[:12]])


def local_path(path: str) -> str:
    """Strip a file: scheme, for paths handed to local-only tools."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
