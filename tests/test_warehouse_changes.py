"""Tables read by name, loads without declared columns, load comparison and refreshes of the mart."""

from __future__ import annotations

import datetime as dt
import json
import random
import time
from collections import Counter

import pytest

from pyspark.sql import functions as F
from stockwise.operators.cleaning import checkpoint_and_decode
from stockwise.plans.availability import MART_COLUMNS
from stockwise.plans.changes import compare_loads, store_load
from stockwise.plans.staging import STAGING_SPECS, stage_frame
from stockwise.schemas import LANDED
from stockwise.sinks.tables import latest_version_path, new_version_path, publish_all, replace_table
from stockwise.sources.undeclared import load_undeclared, read_undeclared_pages


def test_another_session_reads_the_current_rows_by_name(spark, scratch):
    path = str(scratch / "named" / "NAMED_Table")
    replace_table(spark.range(3), path)
    other = spark.newSession()
    assert other.table("NAMED_Table").count() == 3
    replace_table(other.range(5).withColumn("more", F.lit("x")), path)
    for session in (spark, other, spark.newSession()):
        assert session.table("named_table").count() == 5
        assert session.table("NAMED_Table").columns == ["id", "more"]
    spark.sql("DROP VIEW NAMED_Table")
    assert publish_all(other, str(scratch / "named")) == ["NAMED_Table"]
    assert spark.table("NAMED_Table").count() == 5


def test_writers_never_share_a_version_number(spark, scratch):
    path = str(scratch / "numbered")
    folders = [new_version_path(spark, path) for _ in range(3)]
    assert len({f.rpartition("/")[2].partition(".")[0] for f in folders}) == 3
    spark.range(1).write.parquet(folders[2])
    spark.range(2).write.parquet(folders[0])
    assert latest_version_path(spark, path).endswith(folders[2].rpartition("/")[2])


def write_pages(folder, pages) -> str:
    folder.mkdir(parents=True)
    (folder / "pages.json").write_text("\n".join(json.dumps(p) if isinstance(p, dict) else p for p in pages), encoding="utf-8")
    return str(folder)


def test_pages_without_a_schema_become_typed_columns(spark, scratch):
    records = [
        {"Key": "1", "Open": True, "__metadata": {"id": "a", "more": {"deep er": "x"}}},
        {"Key": "2", "Date": "/Date(86400000)/", "Nothing": None},
        {"Key": "", "Date": "/Date(0)/", "Late": "only here", "Mixed": 5, "Number": 1.5},
        {"Key": "2", "Mixed": "text", "__metadata": {"id": None}},
    ]
    expected = {
        "Key": ("string", 4), "Open": ("boolean", 1), "__metadata.id": ("string", 1), "__metadata.more.deep er": ("string", 1),
        "Date": ("timestamp_ntz", 2), "Late": ("string", 1), "Mixed": ("string", 2), "Number": ("decimal(2,1)", 1),
    }
    for size in (1, 3, 9):
        pages = [{"d": {"results": records[i : i + size]}} for i in range(0, len(records), size)] + [{"d": {"results": []}}, ""]
        folder = write_pages(scratch / f"pages-{size}", pages)
        target = str(scratch / f"undeclared-{size}")
        found = load_undeclared(spark, {"things": folder}, target).collect()
        assert {r.column_name: (r.column_type, r.value_count) for r in found} == expected
        assert {(r.entity_name, r.record_count) for r in found} == {("things", 4)}
        stored = spark.newSession().table("RAW_things")
        assert Counter(r["Date"] for r in stored.collect()) == {None: 2, dt.datetime(1970, 1, 2): 1, dt.datetime(1970, 1, 1): 1}
        assert {r["Mixed"] for r in stored.collect()} == {None, "5", "text"}


def test_only_whole_pages_are_loaded(spark, scratch):
    good = {"d": {"results": [{"A": "1"}]}}
    for i, bad in enumerate([{"error": "made up"}, {"d": {"results": "made up"}}, '{"d": {"results": [{"A"']):
        with pytest.raises(Exception, match="envelope|MALFORMED"):
            load_undeclared(spark, {"bad": write_pages(scratch / f"bad-{i}", [good, bad])}, str(scratch / "bad")).collect()
    empty = write_pages(scratch / "no-records", [{"d": {"results": []}}, {"d": {"results": [{}, {"A": None}]}}])
    assert read_undeclared_pages(spark, empty) is None
    assert load_undeclared(spark, {"none": empty}, str(scratch / "none")).count() == 0


def test_date_columns_are_found_while_rows_are_written(spark):
    rows = [("/Date(0)/", "/Date(0)/")] * 4 + [("/Date(1)/", "x"), (None, None)]
    kept, dates = checkpoint_and_decode(spark.createDataFrame(rows, "`a.b` string, c string"))
    assert (dates, kept.count(), kept.dtypes[0][1]) == (["a.b"], 6, "timestamp_ntz")
    started = time.monotonic()
    for spec in STAGING_SPECS:
        empty = spark.createDataFrame([], LANDED[spec.extract])
        assert stage_frame(empty, spec)[1] == []
    assert time.monotonic() - started < 120


def test_loads_are_compared_like_a_plain_loop(spark, scratch):
    rng = random.Random(3)
    schema = "id string, a string, b boolean, `c.d` int"

    def load(n: int) -> list[tuple]:
        return [(str(rng.randrange(60)), rng.choice(["", None, "x", "X"]), rng.choice([True, None]), rng.choice([1, None])) for _ in range(n)]

    def greatest(rows: list[tuple]) -> dict:
        found: dict = {}
        for key, *values in rows:
            order = tuple((v is not None, v if v is not None else 0) for v in values)
            found[key] = max(found.get(key, (order, values)), (order, values), key=lambda p: p[0])
        return {k: v for k, (_, v) in found.items()}

    old, new = load(80), [*load(60), (None, "x", True, 1)]
    before, after = greatest(old), greatest(new)
    expected = {}
    for key in before.keys() | after.keys():
        if key not in before or key not in after:
            expected[key] = ("removed" if key in before else "added", [])
        elif changed := [c for c, x, y in zip(("a", "b", "c.d"), before[key], after[key], strict=True) if x != y]:
            expected[key] = ("changed", changed)
    older, newer = (spark.createDataFrame(rows, schema) for rows in (old, new))
    path = str(scratch / "full-loads")
    assert store_load(older, path, "id") is None
    assert {r.id: (r.ChangeType, r.ChangedColumns) for r in store_load(newer, path, "id").collect()} == expected
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    back = {r.id: (swapped[r.ChangeType], r.ChangedColumns) for r in compare_loads(newer, older, "id").collect()}
    assert back == expected
    assert store_load(newer, path, "id").count() == 0
