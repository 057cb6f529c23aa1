"""File-system queries through Hadoop's ``FileSystem`` API, so that paths on any
storage Spark can reach (local, HDFS, object stores) behave alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """The full URI of a path, URL-encoded, in the spelling that other libraries share."""
    fs, p = _path(spark, path)
    uri = str(fs.makeQualified(p).toUri().toString())
    return uri.replace("s3a://", "s3://", 1) if uri.startswith("s3a://") else uri


def folder_path(spark: SparkSession, path: str, encoded: bool) -> str:
    """The path part of a folder's qualified URI, with a trailing slash.

    ``encoded`` gives the URL-encoded spelling used by file URIs in scan
    metadata; otherwise the plain spelling.
    """
    fs, p = _path(spark, path)
    uri = fs.makeQualified(p).toUri()
    raw = uri.getRawPath() if encoded else uri.getPath()
    return raw.rstrip("/") + "/"


def list_children(spark: SparkSession, path: str, directories: bool | None = None) -> list[str]:
    """Names of the entries of a folder, sorted; hidden (``_`` or ``.``) names skipped."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if directories is not None and bool(st.isDirectory()) != directories:
            continue
        names.append(name)
    return sorted(names)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate results, for callers that made it themselves."""
    fs, p = _path(spark, path)
    fs.delete(p, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically enough for a commit marker (fails if it exists)."""
    fs, p = _path(spark, path)
    out = fs.create(p, False)
    try:
        data = bytearray(text.encode("utf-8"))
        out.write(data)
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a file that ``write_marker`` made."""
    fs, p = _path(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode("utf-8")
    finally:
        source.close()
