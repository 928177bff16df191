"""File access through Spark's Hadoop file system layer, so that any path the
cluster can read (HDFS, object stores, local mounts) works the same way."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from climstar.session import COMPRESSION


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column=value`` sub-folders of ``path`` (empty if absent)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(name[len(prefix):])
    return values


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if exists(spark, path) else None


def write_partition(df: DataFrame, root: str, column: str, value, mode: str = "overwrite") -> str:
    """Write ``df`` as the ``column=value`` partition of ``root``, replacing a
    previous attempt of the same partition (so a retry never doubles rows)."""
    path = f"{root.rstrip('/')}/{column}={value}"
    df.write.mode(mode).parquet(path, compression=COMPRESSION)
    return path


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path`` (empty if absent)."""
    fs, p = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create the small file ``path`` complete and at once; False if it exists already.

    Of several callers exactly one succeeds.  This needs a file system whose
    rename is atomic and never replaces a file, such as HDFS; local files are
    linked instead, as their rename would replace.
    """
    fs, target = _fs_path(spark, path)
    _, draft = _fs_path(spark, f"{path}.{uuid.uuid4().hex}")
    fs.mkdirs(target.getParent())
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.getUri().getScheme() != "file":
        done = not fs.exists(target) and fs.rename(draft, target)
    else:
        jvm = spark.sparkContext._jvm
        local = [jvm.java.io.File(p.toUri().getPath()).toPath() for p in (target, draft)]
        try:
            jvm.java.nio.file.Files.createLink(*local)
            done = True
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
                raise
            done = False
    if fs.exists(draft):
        fs.delete(draft, False)
    return done


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
