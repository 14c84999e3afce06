"""Small filesystem operations on shared storage.

Paths may be on any filesystem the cluster can reach (HDFS, object stores,
a shared mount). Only metadata calls and tiny marker files go through here;
data is always read and written by Spark tasks. The session's Hadoop
FileSystem is used when the session has a JVM; otherwise (for example a
remote Spark Connect session) the same calls go through pyarrow.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with its filesystem, so that tasks go where Spark itself would.

    A path without a scheme lies on the cluster's default filesystem. Only Spark knows that
    one; a plain file call in a task would write to the executor's own disk.
    """
    if "://" in path or path.startswith("file:"):
        return path
    hfs, p = _hadoop(spark, path)
    return str(hfs.makeQualified(p).toString()) if hfs is not None else f"file://{os.path.abspath(path)}"


def arrow_filesystem(path: str):
    """(pyarrow filesystem, path inside it) for a local path or a URI."""
    from pyarrow import fs as pafs
    for alias in ("s3a://", "s3n://"):  # Hadoop's names for what pyarrow calls s3
        if path.startswith(alias):
            path = "s3://" + path[len(alias):]
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    if "://" not in path:
        path = "file://" + path
    return pafs.FileSystem.from_uri(path)


def _hadoop(spark: SparkSession, path: str):
    try:
        sc = spark.sparkContext
        jvm = sc._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(sc._jsc.hadoopConfiguration()), hpath
    except Exception:
        return None, None


def exists(spark: SparkSession, path: str) -> bool:
    hfs, p = _hadoop(spark, path)
    if hfs is not None:
        return bool(hfs.exists(p))
    from pyarrow import fs as pafs
    filesystem, inner = arrow_filesystem(path)
    return filesystem.get_file_info(inner).type != pafs.FileType.NotFound


def is_dir(spark: SparkSession, path: str) -> bool:
    hfs, p = _hadoop(spark, path)
    if hfs is not None:
        return bool(hfs.exists(p)) and bool(hfs.getFileStatus(p).isDirectory())
    from pyarrow import fs as pafs
    filesystem, inner = arrow_filesystem(path)
    return filesystem.get_file_info(inner).type == pafs.FileType.Directory


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty if it is missing."""
    hfs, p = _hadoop(spark, path)
    if hfs is not None:
        if not hfs.exists(p):
            return []
        return [status.getPath().getName() for status in hfs.listStatus(p)]
    from pyarrow import fs as pafs
    filesystem, inner = arrow_filesystem(path)
    if filesystem.get_file_info(inner).type != pafs.FileType.Directory:
        return []
    return [info.base_name for info in filesystem.get_file_info(pafs.FileSelector(inner))]


def touch(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that appears with its whole text at once; fails if it already exists.

    The text goes to a hidden name beside ``path`` first. Of several writers that create the same
    path, one succeeds: a rename in HDFS never replaces a file, and neither does a link to it on
    a local or mounted disk. Object stores promise no such thing, so there a path needs a single
    writer.
    """
    if exists(spark, path):
        raise FileExistsError(path)
    folder, _, name = path.rpartition("/")
    staged = f"{folder}/.{name}.{uuid.uuid4().hex}"
    hfs, p = _hadoop(spark, path)
    if hfs is not None:
        from_path = _hadoop(spark, staged)[1]
        out = hfs.create(from_path, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if hfs.getScheme() == "file":
            try:
                os.link(from_path.toUri().getPath(), p.toUri().getPath())
            finally:
                hfs.delete(from_path, False)
        elif not hfs.rename(from_path, p):
            hfs.delete(from_path, False)
            raise FileExistsError(path)
        return
    from pyarrow import fs as pafs
    filesystem, inner = arrow_filesystem(path)
    hidden = arrow_filesystem(staged)[1]
    filesystem.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(hidden) as out:
        out.write(text.encode("utf-8"))
    if isinstance(filesystem, pafs.LocalFileSystem):
        try:
            os.link(hidden, inner)
        finally:
            os.remove(hidden)
    else:
        filesystem.move(hidden, inner)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds. Callers pass only folders that they made themselves."""
    hfs, p = _hadoop(spark, path)
    if hfs is not None:
        hfs.delete(p, True)
        return
    filesystem, inner = arrow_filesystem(path)
    filesystem.delete_dir(inner)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it is missing."""
    if not exists(spark, path):
        return None
    hfs, p = _hadoop(spark, path)
    if hfs is not None:
        stream = hfs.open(p)
        try:
            data = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        finally:
            stream.close()
        return bytes(data).decode("utf-8")
    filesystem, inner = arrow_filesystem(path)
    with filesystem.open_input_stream(inner) as stream:
        return stream.read().decode("utf-8")
