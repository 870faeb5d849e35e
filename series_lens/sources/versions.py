"""Versioned output folders: replace an output by publishing a new version, never by deleting.

Layout below an output root::

    v=<id>/          one complete write (any format)
    _published/<id>  an empty marker, created only after the write has succeeded

Version ids sort by creation time, so the current version is the greatest published id.
Creating the marker is one atomic file creation: readers see the previous version or the new
one, never a half-written folder, and a failed write leaves the previous version current.
Older versions stay where they are; retention is the owner's choice.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

MARKERS = "_published"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version_id() -> str:
    """A time-sortable, unique version id."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/v={version}"


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Mark a completely written version as current."""
    fs, marker = _fs_path(spark, f"{root.rstrip('/')}/{MARKERS}/{version}")
    fs.create(marker, False).close()


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """Published version ids, oldest first."""
    fs, folder = _fs_path(spark, f"{root.rstrip('/')}/{MARKERS}")
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return sorted(n for n in names if not n.startswith((".", "_")))


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = published_versions(spark, root)
    return versions[-1] if versions else None


def write_version(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Run ``write(path)`` into a new version folder, then publish it; returns the id.

    ``write`` should use ``mode("errorifexists")``: the folder is new, so nothing is replaced.
    """
    version = new_version_id()
    write(version_path(root, version))
    publish(spark, root, version)
    return version


def resolve(spark: SparkSession, path: str) -> str:
    """The folder holding the current data of ``path``: its latest published version when
    ``path`` is a versioned output, otherwise ``path`` itself."""
    version = current_version(spark, path)
    return version_path(path, version) if version else path
