"""Test support: a local Spark session fixture, DuckDB views over the landed tables, bag comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import uuid
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from stockwise.session import build_session, checkpoint_root

TABLES = (
    "stock_lines", "sales_orders", "sales_order_items", "sales_schedule_lines", "purchase_order_items",
    "purchase_schedule_lines", "billing_items", "products", "product_changes", "product_descriptions",
    "product_sales_delivery", "hierarchy_map", "billing_headers", "inbound_delivery_items",
)

AS_OF = dt.date(2025, 7, 1)


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def data_dir(name: str) -> str:
    """A folder of landed tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or the odd-rows copy."""
    folder = data_root() / name
    if not folder.exists():
        pytest.skip(f"no test tables in {folder}")
    return str(folder)


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="stockwise-tests-"))


@pytest.fixture(scope="session")
def spark(scratch: Path) -> SparkSession:
    session = build_session(
        app_name="stockwise-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={
            "spark.stockwise.tableDir": str(scratch / "tables"),
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


def fresh_stream_state(spark: SparkSession) -> dict[str, str]:
    """Checkpoint and snapshot folders of a new stream state below the session's checkpoint root."""
    root = f"{checkpoint_root(spark)}/stockwise-tests/{uuid.uuid4().hex}"
    return {"checkpoint": f"{root}/checkpoint"}


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, int):
        return ("dec", str(Decimal(v)))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same_bag(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    a, e = Counter(actual), Counter(expected)
    if a == e:
        return
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    raise AssertionError(
        f"{label}: {len(actual)} rows vs {len(expected)} expected\n"
        f"  expected but absent: {missing}\n  present but unexpected: {extra}"
    )
