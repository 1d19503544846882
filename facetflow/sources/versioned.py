"""Numbered, write-once output versions: publish without replacing in place.

A versioned table lives under ``root/<prefix>=<N>``. A writer always writes a
new, higher N; readers take the highest N whose write committed (Spark leaves
``_SUCCESS`` in a committed folder). A failed write therefore never hides the
previous version, and nothing older is ever modified or removed.
"""

from __future__ import annotations

import time
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def committed_versions(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Version numbers under ``root`` whose folder holds a ``_SUCCESS`` marker."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(prefix + "="):
            continue
        tail = name[len(prefix) + 1 :]
        if not tail.isdigit():
            continue
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if fs.exists(marker):
            out.append(int(tail))
    return sorted(out)


def all_versions(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Every version number present, committed or not (new ones go above all)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "=") and name[len(prefix) + 1 :].isdigit():
            out.append(int(name[len(prefix) + 1 :]))
    return sorted(out)


def version_path(root: str, prefix: str, n: int) -> str:
    return f"{root.rstrip('/')}/{prefix}={n}"


def latest_path(spark: SparkSession, root: str, prefix: str) -> str | None:
    versions = committed_versions(spark, root, prefix)
    return version_path(root, prefix, versions[-1]) if versions else None


class VersionTakenError(Exception):
    """Another writer has written the version that was to follow the one read."""


def _create(fs, path) -> bool:
    """Create an empty file; False if it exists, or another writer was faster."""
    try:
        return fs.createNewFile(path)
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise


def claim_after(spark: SparkSession, root: str, prefix: str, last: int, patience: float = 600) -> tuple[int, str]:
    """Claim the version after ``last``, the newest that the caller has read.

    Of several writers the shared file system lets one create the claim. The others wait
    until that version is committed and get VersionTakenError: they have to read it and start
    again. A claim not fulfilled within ``patience`` seconds counts as abandoned.
    """
    fs, p = _fs(spark, root)
    for n in count(last + 1):
        claim = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, f"_claims/{prefix}={n}")
        if n not in all_versions(spark, root, prefix) and _create(fs, claim):
            return n, version_path(root, prefix, n)
        waited = time.monotonic() + patience
        while time.monotonic() < waited:
            if n in committed_versions(spark, root, prefix):
                raise VersionTakenError(f"{prefix} {n}")
            time.sleep(0.5)


def next_path(spark: SparkSession, root: str, prefix: str, at_least: int = 1) -> tuple[int, str]:
    existing = all_versions(spark, root, prefix)
    n = max([at_least - 1, *existing]) + 1
    return n, version_path(root, prefix, n)
