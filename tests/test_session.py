"""Session helpers: one as-of date per run, storage roots, concurrent independent jobs."""

from __future__ import annotations

import datetime as dt

import pytest

from stockwise import session


def test_as_of_is_resolved_once_and_accepts_text(spark):
    assert session.resolve_as_of(spark, "2025-07-01") == dt.date(2025, 7, 1)
    assert session.resolve_as_of(spark, dt.datetime(2025, 7, 1, 13, 0)) == dt.date(2025, 7, 1)
    assert session.resolve_as_of(spark, None) == session.run_date(spark)


def test_roots_come_from_the_session(spark):
    assert session.table_root(spark) == spark.conf.get(session.TABLE_DIR_CONF).rstrip("/")
    root = session.checkpoint_root(spark)
    assert root
    assert root == (spark.conf.get("spark.checkpoint.dir", None) or root)


def test_a_cluster_may_share_its_tables_under_a_plain_path(spark, monkeypatch):
    # A made-up cluster: only its name matters here.
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert session.table_root(spark) == spark.conf.get(session.TABLE_DIR_CONF).rstrip("/")


def test_source_tag_is_stable_and_distinct():
    assert session.source_tag("/data/a/") == session.source_tag("/data/a")
    assert session.source_tag("/data/a") != session.source_tag("/data/b")


def test_concurrent_tasks_keep_order_and_raise_failures():
    assert session.run_concurrently([lambda i=i: i * i for i in range(6)], workers=3) == [0, 1, 4, 9, 16, 25]

    def boom():
        raise RuntimeError("made-up failure for the test")

    with pytest.raises(RuntimeError):
        session.run_concurrently([lambda: 1, boom, lambda: 3], workers=2)


def test_concurrent_spark_jobs(spark):
    counts = session.run_concurrently([lambda n=n: spark.range(n).count() for n in (10, 20, 30, 40)])
    assert counts == [10, 20, 30, 40]
