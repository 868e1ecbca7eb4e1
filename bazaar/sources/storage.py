"""Where jobs keep the tables and checkpoints they write.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
every job call writes under a fresh sub-folder of it, so repeated calls never
touch each other's output. Only a session without that setting (a local run or a
test) gets a private folder, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a private one only when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception as err:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this session") from err
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bazaar-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """A setting of the session that goes back to what it was afterwards."""
    before = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it. PySpark has no public call for single files."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small file, replacing what an earlier attempt wrote there. It takes milliseconds, where a
    Spark job takes a good part of a second. The file appears whole or not at all."""
    context, jvm = spark.sparkContext, spark.sparkContext._jvm
    unfinished = f"{path}.{uuid.uuid4().hex[:8]}.unfinished"
    files, source = _file_system(spark, unfinished)
    out = files.create(source, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = context._gateway.new_array(rename, 1)
    options[0] = rename.valueOf("OVERWRITE")
    folder = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), context._jsc.hadoopConfiguration())
    folder.rename(source, jvm.org.apache.hadoop.fs.Path(path), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of one small file, or None if there is none."""
    files, target = _file_system(spark, path)
    if not files.exists(target):
        return None
    stream = files.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def file_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, none if it doesn't exist."""
    files, target = _file_system(spark, path)
    return [status.getPath().getName() for status in files.listStatus(target)] if files.exists(target) else []


def numbered_files(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the files ``<number>.json`` in a folder, in order."""
    return sorted(int(name[:-5]) for name in file_names(spark, path) if re.fullmatch(r"\d+\.json", name))


def empty_files(spark: SparkSession, pattern: str) -> list[tuple[str, str, float]]:
    """(path, name, modification time in seconds) of the files without content under a folder or glob. Spark's
    readers and streams leave them out."""
    files, target = _file_system(spark, pattern)
    found = []
    for status in files.globStatus(target) or []:
        inside = files.listStatus(status.getPath()) if status.isDirectory() else [status]
        empty = [one for one in inside if one.isFile() and one.getLen() == 0]
        found += [(e.getPath().toString(), e.getPath().getName(), e.getModificationTime() / 1000) for e in empty]
    return found
