"""Session settings and the storage locations jobs write to.

Jobs never invent machine-local folders. Stored tables go under the table root:
the ``spark.stockwise.tableDir`` setting when present, else the session's
warehouse directory. Stream checkpoints and lineage cuts go under the folder the
cluster names in ``spark.checkpoint.dir``; only when that is unset (as in a bare
local session) a folder under the table root is used instead.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

TABLE_DIR_CONF = "spark.stockwise.tableDir"
# Independent Spark jobs a run submits at the same time (writes of separate tables).
CONCURRENT_JOBS = 4

R = TypeVar("R")

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "stockwise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution, ANSI casts and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip(path: str) -> str:
    return path.rstrip("/")


def table_root(spark: SparkSession) -> str:
    """Folder under which jobs store their tables.

    On a cluster all machines must see it. A path without a store of its own can do, such
    as a network mount, so nothing is read from the path's form.
    """
    return _strip(spark.conf.get(TABLE_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir"))


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints and lineage cuts.

    Reads ``spark.checkpoint.dir``; when unset, uses a folder below the table root
    and registers it as the context's checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return _strip(configured)
    fallback = f"{table_root(spark)}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def source_tag(source_dir: str) -> str:
    """Short stable tag of an input folder, so state of different inputs never mixes."""
    return hashlib.sha1(_strip(source_dir).encode("utf-8")).hexdigest()[:12]


def run_date(spark: SparkSession) -> dt.date:
    """Today's date in the session time zone, taken once per run."""
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    try:
        return dt.datetime.now(ZoneInfo(zone)).date()
    except (KeyError, ValueError):
        return dt.datetime.now(dt.timezone.utc).date()


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None) -> dt.date:
    """One as-of date for a whole run: the given one, else today's date."""
    if as_of is None:
        return run_date(spark)
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def run_concurrently(tasks: Sequence[Callable[[], R]], workers: int = CONCURRENT_JOBS) -> list[R]:
    """Run independent Spark actions from a thread pool; results in task order.

    Spark runs jobs from several threads at once, so small independent writes
    share the executors instead of waiting for each other. The first failure is
    raised after all tasks have finished.
    """
    if len(tasks) <= 1 or workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
