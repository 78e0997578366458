"""Where jobs keep what they write, and small file-system helpers over Hadoop paths.

Jobs that need a place for intermediate or output tables use the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees the same files and a lost executor's work can be
recomputed from them. Paths go through Hadoop's FileSystem, so HDFS, object stores and local
folders all work.
"""

from __future__ import annotations

import urllib.parse
import uuid

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if the session names none."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(f"{CHECKPOINT_DIR} is not set; jobs need a shared folder to write to")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/fleetcast/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def matching_paths(spark: SparkSession, path: str) -> list[str]:
    """The file or folder that ``path`` names, or all that match it if it is a pattern; fails if there is none."""
    fs, p = _fs(spark, path)
    found = [s.getPath().toString() for s in fs.globStatus(p) or []]
    if not found:
        raise FileNotFoundError(path)
    return found


def arrow_store(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """For Python in tasks: the mounted folder or the store that holds ``path``, and its place there."""
    if urllib.parse.urlsplit(path).scheme in ("", "file"):
        return arrow_fs.LocalFileSystem(), path.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(urllib.parse.quote(path.replace("s3a://", "s3://", 1), safe=":/@?=&"))


def state_of_files(spark: SparkSession, paths: list[str]) -> int:
    """A number that changes with any file under ``paths``; only names, sizes and times are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0] or 0


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or manifest) through Hadoop's FileSystem."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    return "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, none if it does not exist."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def rename_new(spark: SparkSession, source: str, target: str) -> None:
    """Give a file its final name in one step; fails if that name is taken."""
    fs, p = _fs(spark, source)
    final = _fs(spark, target)[1]
    if fs.exists(final) or not fs.rename(p, final):
        raise FileExistsError(f"{target} was written by another job")
