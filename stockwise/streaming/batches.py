"""Folders that streams read and write: landed files to follow, and one committed folder per micro-batch.

A micro-batch writes its result to a new folder named by the batch id. The folder counts
once its ``_SUCCESS`` marker exists, so readers never see a partial result, and a
replayed batch finds its result in place.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

_VERSION = re.compile(r"v=(\d+)\.([0-9a-f]+)")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def new_snapshot(snapshots: str, batch_id: int) -> str:
    """A new folder for the result of a batch; a repeated attempt gets another one."""
    return f"{snapshots}/v={batch_id:010d}.{uuid.uuid4().hex}"


def committed_snapshots(spark: SparkSession, snapshots: str) -> dict[int, str]:
    """Batch id -> folder of every committed snapshot."""
    root, fs, jvm = _fs(spark, snapshots)
    if not fs.exists(root):
        return {}
    out = {}
    for status in fs.listStatus(root):
        m = _VERSION.fullmatch(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out[int(m.group(1))] = status.getPath().toString()
    return out


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs, _ = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def landing_identity(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the files of an extract, which change when it is landed again."""
    root, fs, _ = _fs(spark, path)
    files = sorted(fs.listStatus(root), key=lambda s: s.getPath().getName()) if fs.exists(root) else []
    return ";".join(f"{s.getPath().getName()}:{s.getLen()}:{s.getModificationTime()}" for s in files)


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` as a file stream accepts it: a folder, or a pattern that matches just the one file."""
    return path[:-1] + "[" + path[-1] + "]" if is_file(spark, path) else path
