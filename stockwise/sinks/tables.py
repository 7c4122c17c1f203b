"""Table writers: replace, append, typed creation and keyed upsert.

A stored table is a folder of versions, ``<table>/_versions/<n>.<id>``, each a complete
Parquet table. Spark skips names with an underscore, so a plain read of the table's
folder fails instead of adding up versions; the current one is also a view in the catalog
under the table's name, for every session. A version counts once its ``_SUCCESS`` marker exists, and readers
take the latest (:func:`read_latest`). A full refresh writes a new version in one
job, so content and schema are replaced at once and readers never see a partial
table. Nothing is deleted: earlier versions stay until an operator removes them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwise.operators.aggregations import last_per_key

TEXT_WIDE = 1000
TEXT_NARROW = 100
# Lower-cased name parts that mark a long text column.
WIDE_TEXT_MARKERS = ("description", "name", "text")


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", sort_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` (a new version, one write) and return it read back.

    With ``sort_by`` each task sorts its rows before it writes them. Row groups then hold
    narrow ranges of those columns, so readers that filter on them skip the others.
    """
    spark, version = df.sparkSession, new_version_path(df.sparkSession, path)
    rows = df.sortWithinPartitions(*sort_by) if sort_by else df
    rows.write.mode("errorifexists").format(fmt).save(version)
    publish(spark, path, version, fmt)
    return spark.read.format(fmt).load(version)


def publish(spark: SparkSession, table_path: str, version: str, fmt: str = "parquet") -> str | None:
    """Let the catalog's view named like the table show this version; returns the name.

    The view is replaced in one step and belongs to the catalog, not to the session: other
    sessions see the new rows at once, and with a metastore later applications do too.
    Folders whose name is no plain identifier get no view.
    """
    name = table_path.rstrip("/").rpartition("/")[2]
    if not name.isidentifier():
        return None
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM {fmt}.`{version}`")
    return name


def publish_all(spark: SparkSession, root: str) -> list[str]:
    """Make every table stored below ``root`` readable by its name, for an application without a metastore."""
    folder, fs, _ = _fs(spark, root)
    found = [status.getPath().toString() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    latest = [(path, latest_version_path(spark, path)) for path in sorted(found)]
    return [name for path, version in latest if version and (name := publish(spark, path, version))]


def append_rows(df: DataFrame, path: str, chunk_size: int = 100_000, fmt: str = "parquet") -> DataFrame:
    """Append ``df`` to the table version at ``path``; files hold at most ``chunk_size`` rows.

    Earlier rows are never removed; appending twice adds the rows twice.
    """
    (df.write.mode("append").format(fmt).option("maxRecordsPerFile", int(chunk_size)).save(path))
    return df.sparkSession.read.format(fmt).load(path)


def sql_type_by_name(name: str, dtype: T.DataType) -> tuple[str, int | None]:
    """SQL column type from the Spark type, text widths from the column name."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "DATETIME", None
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "BIGINT", None
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "FLOAT", None
    if isinstance(dtype, T.BooleanType):
        return "BIT", None
    lowered = name.lower()
    width = TEXT_WIDE if any(m in lowered for m in WIDE_TEXT_MARKERS) else TEXT_NARROW
    return f"VARCHAR({width})", width


def sql_types_by_name(schema: T.StructType) -> list[tuple[str, int, str, int | None]]:
    """(column, 1-based position, SQL type, width) for every column of ``schema``."""
    out = []
    for i, f in enumerate(schema.fields, start=1):
        sql_type, width = sql_type_by_name(f.name, f.dataType)
        out.append((f.name, i, sql_type, width))
    return out


def create_empty_version(df: DataFrame, path: str) -> str:
    """A new, empty version of the table at ``path`` with ``df``'s columns; returns its folder."""
    version = new_version_path(df.sparkSession, path)
    df.limit(0).write.mode("errorifexists").parquet(version)
    return version


def create_typed_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with an empty one of ``df``'s columns.

    Returns one row per column with the SQL type a database target would get.
    """
    create_empty_version(df, path)
    rows = sql_types_by_name(df.schema)
    schema = "column_name string, position int, sql_type string"
    return df.sparkSession.createDataFrame([(n, p, t) for n, p, t, _ in rows], schema)


def jdbc_column_types(df: DataFrame) -> str:
    """``createTableColumnTypes`` option text for a JDBC target, text columns only."""
    parts = []
    for name, _, sql_type, width in sql_types_by_name(df.schema):
        if width is not None:
            parts.append(f"{name} {sql_type}")
    return ", ".join(parts)


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                       batch_size: int = 100_000, max_connections: int = 8) -> None:
    """Full refresh of a caller-named database table through JDBC.

    Text columns get widths by column name, inserts are batched, and at most
    ``max_connections`` tasks write at once, so the database is not flooded.
    """
    (df.write.mode("overwrite").format("jdbc")
     .option("url", url).option("dbtable", table)
     .option("createTableColumnTypes", jdbc_column_types(df))
     .option("batchsize", int(batch_size))
     .option("numPartitions", int(max_connections))
     .options(**(properties or {}))
     .save())


_VERSION = re.compile(r"(\d+)\.([0-9a-f]+)")
VERSIONS = "_versions"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def list_versions(spark: SparkSession, table_path: str) -> list[tuple[int, str]]:
    """Committed versions of a table as (number, folder), oldest first."""
    root, fs, jvm = _fs(spark, f"{table_path.rstrip('/')}/{VERSIONS}")
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        m = _VERSION.fullmatch(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append((int(m.group(1)), status.getPath().toString()))
    return sorted(out)


def new_version_path(spark: SparkSession, table_path: str) -> str:
    """Folder for the next version of a table. Its number is taken by an empty file, so no two writers share it."""
    versions = list_versions(spark, table_path)
    n = versions[-1][0] + 1 if versions else 0
    root, fs, jvm = _fs(spark, f"{table_path.rstrip('/')}/{VERSIONS}")
    fs.mkdirs(root)
    while not fs.createNewFile(jvm.org.apache.hadoop.fs.Path(root, f"_{n:010d}")):
        n += 1
    return f"{table_path.rstrip('/')}/{VERSIONS}/{n:010d}.{uuid.uuid4().hex[:12]}"


def latest_version_path(spark: SparkSession, table_path: str) -> str | None:
    versions = list_versions(spark, table_path)
    return versions[-1][1] if versions else None


def read_latest(spark: SparkSession, table_path: str, fmt: str = "parquet") -> DataFrame:
    """The current content of a stored table: its latest committed version."""
    version = latest_version_path(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no committed version of {table_path}")
    return spark.read.format(fmt).load(version)


def keyed_upsert(base: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 columns: Sequence[str]) -> DataFrame:
    """Base rows, with each batch key replaced by the batch's latest row for it.

    The batch is reduced to its latest row per key (by ``order``), keys new to the
    base are added, others stay. Applying the same batch again gives the same rows.
    """
    latest = last_per_key(batch.select(*columns, *[o.alias(f"__o{i}") for i, o in enumerate(order)]),
                          keys, [F.col(f"__o{i}") for i in range(len(order))], columns=list(columns))
    latest = latest.select(*columns)
    kept = base.select(*columns).join(latest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(latest)


def write_new_version(df: DataFrame, table_path: str) -> DataFrame:
    """Write ``df`` as the next version of the table and return that version read back."""
    return replace_table(df, table_path)
