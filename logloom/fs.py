"""Small file-system helpers over Hadoop's FileSystem API.

They work on any file system Spark can read (local, HDFS, object stores) and
are used for bookkeeping only: existence checks, fingerprints of inputs,
progress markers and removal of staging folders a job created itself.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every data file below ``path``.

    Hidden and bookkeeping files (``_``/``.`` prefixes) are skipped.
    """
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith(("_", ".")) or not name.endswith(suffix):
            continue
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return out


def total_bytes(spark: SparkSession, path: str) -> int:
    """Size of everything below ``path``, in one call whatever the number of files; 0 when it is absent."""
    fs, p = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short digest of each path's size, file count and time of change.

    Derived tables are stored under this digest so they are rebuilt when their
    inputs change and reused otherwise.  It takes two calls a path, not one a
    file.  A file replaced in a nested folder by one of equal size goes
    unnoticed; jobs take ``rebuild`` for that.
    """
    from logloom import __version__

    # The library version is part of the digest, so a new release never
    # reuses tables derived by an older one.
    h = hashlib.sha1(__version__.encode())
    for path in paths:
        fs, p = _fs_path(spark, path)
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            changed = fs.getFileStatus(p).getModificationTime()
            h.update(f"{path}|{summary.getLength()}|{summary.getFileCount()}|{changed}".encode())
    return h.hexdigest()[:16]


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (progress records, markers), replacing an earlier one in a single step."""
    fs, written = _fs_path(spark, f"{path}.{uuid.uuid4().hex[:8]}")
    out = fs.create(written, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = spark._jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(written, fs.makeQualified(spark._jvm.org.apache.hadoop.fs.Path(path)), how)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Read a file written by :func:`write_marker`; None when it is absent."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jio = spark._jvm.java.io
    reader = jio.BufferedReader(jio.InputStreamReader(fs.open(p), "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
