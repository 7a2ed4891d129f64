"""Folder listing, small files and clean-up through Hadoop's FileSystem, so any cluster path works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme; one without gets that of the cluster's default file system."""
    fs, p = _fs_and_path(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when ``path`` does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, recursive)
    out = []
    while it.hasNext():
        out.append(it.next().getPath().toString())
    return sorted(out)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or replace a small text file atomically: a hidden temporary file is renamed over
    it, so readers see the old text, the new one or no file, never a part (markers and
    manifests rely on this)."""
    import uuid

    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_tmp-{uuid.uuid4().hex}-{p.getName()}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    choice = spark.sparkContext._gateway.new_array(rename, 1)
    choice[0] = rename.OVERWRITE
    place = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    place.rename(fs.makeQualified(tmp), fs.makeQualified(p), choice)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


_made: set[str] = set()


def making(spark: SparkSession, path: str) -> str:
    """Note that this run is about to create the folder ``path``; returns ``path``.

    A folder that exists already is not noted, so ``delete_made`` will not touch it.
    """
    if not exists(spark, path):
        _made.add(qualified(spark, path))
    return path


def delete_made(spark: SparkSession, path: str) -> bool:
    """Delete a folder that this run created; leave any other and return False."""
    full = qualified(spark, path)
    if full not in _made:
        return False
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
    _made.discard(full)
    return True
