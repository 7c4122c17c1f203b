"""The product change stream survives restarts and replays; model plans stay on the JVM and prune their scans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from support import AS_OF, assert_same_bag, data_dir, duck_for, duck_rows, fresh_stream_state, spark_rows
from stockwise.plans import jobs, sqltext, staging
from stockwise.schemas import PRODUCT_CHANGES
from stockwise.sources.landed import read_landed, read_table
from stockwise.streaming import product_changes as stream


def test_stream_in_batches_restart_and_replay(spark, scratch):
    source = data_dir("odd")
    landing = str(scratch / "landing_changes")
    changes = read_landed(spark, source, "product_changes")
    changes.repartition(4).write.mode("overwrite").parquet(landing)
    state = fresh_stream_state(spark)
    first = stream.run_product_change_stream(spark, source, changes_path=landing, files_per_batch=1, **state)
    expected = duck_rows(duck_for(source), sqltext.load("product_change_stream"))[1]
    assert_same_bag(spark_rows(first), expected, "stream in four batches")
    batches = stream.committed_snapshots(spark, stream.snapshots_of(state["checkpoint"]))
    assert len(batches) == 4

    again = stream.run_product_change_stream(spark, source, changes_path=landing, files_per_batch=1, **state)
    assert_same_bag(spark_rows(again), expected, "restart with nothing new")
    assert stream.committed_snapshots(spark, stream.snapshots_of(state["checkpoint"])) == batches

    replayed_id = max(batches)
    stream.SnapshotWriter(stream.snapshots_of(state["checkpoint"]), source)(changes.limit(5), replayed_id)
    assert stream.committed_snapshots(spark, stream.snapshots_of(state["checkpoint"])) == batches


def test_late_older_change_does_not_replace_newer_version(spark, scratch):
    source = data_dir("sf0.001")
    landing = str(scratch / "landing_late")
    changes = read_landed(spark, source, "product_changes")
    changes.write.mode("errorifexists").parquet(f"{landing}/part1")
    state = fresh_stream_state(spark)
    before = {r.Product: r for r in
              stream.run_product_change_stream(spark, source, changes_path=landing, **state).collect()}
    assert len(stream.committed_snapshots(spark, stream.snapshots_of(state["checkpoint"]))) == 1
    # A made-up late change, older than every version, arriving after the others.
    late = changes.limit(1).withColumn("LastChangeDateTime", F.lit("/Date(0)/")) \
        .withColumn("ProductType", F.lit("LATE")).withColumn("landed_at", F.lit(dt.datetime(2030, 1, 1)))
    late.select(*PRODUCT_CHANGES.fieldNames()).write.mode("errorifexists").parquet(f"{landing}/part2")
    after = {r.Product: r for r in
             stream.run_product_change_stream(spark, source, changes_path=landing, **state).collect()}
    assert len(stream.committed_snapshots(spark, stream.snapshots_of(state["checkpoint"]))) == 2
    assert after == before
    expected = duck_rows(duck_for(source), sqltext.load("product_change_stream"))[1]
    assert_same_bag(spark_rows(stream.latest_snapshot(spark, stream.snapshots_of(state["checkpoint"]))), expected, "after late change")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


MODEL_PLANS = {
    "inventory_balances": lambda s, d: jobs.inventory_balances(s, d),
    "sales_demand": lambda s, d: jobs.sales_demand(s, d),
    "future_demand": lambda s, d: jobs.future_demand(s, d, AS_OF),
    "open_purchase_supply": lambda s, d: jobs.open_purchase_supply(s, d, AS_OF),
    "product_dimension": lambda s, d: jobs.product_dimension(s, d),
    "availability": lambda s, d: jobs.availability(s, d, AS_OF),
    "demand_without_stock": lambda s, d: jobs.demand_without_stock(s, d, AS_OF),
}


@pytest.mark.parametrize("name", sorted(MODEL_PLANS))
def test_model_plans_have_no_python_or_cartesian_steps(spark, name):
    plan = _plan(MODEL_PLANS[name](spark, data_dir("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_filters_and_columns_reach_the_scan(spark):
    source = data_dir("sf0.001")
    plant_plan = _plan(read_landed(spark, source, "stock_lines").filter(F.col("Plant").isin("1010", "1020"))
                       .select("Material", "Plant"))
    assert "PushedFilters: [IsNotNull(Plant), In(Plant" in plant_plan or "In(Plant" in plant_plan
    assert "ReadSchema: struct<Material:string,Plant:string>" in plant_plan
    org_plan = _plan(jobs.org_range_filter(spark, source))
    assert "GreaterThanOrEqual(SalesOrganization,7500)" in org_plan
    assert "LessThan(SalesOrganization,7600)" in org_plan
    supply_plan = _plan(jobs.open_purchase_supply(spark, source, AS_OF))
    assert "IsNotNull(IsCompletelyDelivered)" in supply_plan and "EqualTo(IsCompletelyDelivered" in supply_plan
    inv_plan = _plan(jobs.inventory_balances(spark, source))
    assert "__metadata" not in inv_plan.split("ReadSchema:")[1].split("\n")[0]


def test_staging_load_report(spark):
    report = {r.staging_table: r for r in staging.staging_full_load(spark, data_dir("sf0.001")).collect()}
    assert len(report) == 10
    assert report["STG_SalesOrder"].date_columns == 3
    assert report["STG_Product"].columns_written == 19
    assert report["STG_BillingItem"].columns_written == 12


def test_plant_stock_is_written_in_order_of_plant(spark, scratch):
    target = str(scratch / "plant-stock")
    loaded = staging.plant_stock_load(spark, data_dir("sf0.01"), plants=["1010", "1020", "210A", ""], target_dir=target)
    assert loaded.columns[:3] == ["Material", "Plant", "StorageLocation"]
    stored = read_table(spark, f"{target}/STG_MaterialStockPlant")
    assert "PushedFilters: [IsNotNull(Plant), EqualTo(Plant,1010)]" in _plan(stored.filter(F.col("Plant") == "1010"))
    for file in stored.inputFiles():
        plants = [r.Plant for r in spark.read.parquet(file).coalesce(1).select("Plant").collect()]
        assert plants == sorted(plants)


def test_numeric_plant_codes_stay_text(spark, scratch):
    loaded = staging.plant_stock_load(spark, data_dir("sf0.001"), plants=["1010", "1020"],
                                      target_dir=str(scratch / "plant-stock-numeric"))
    assert dict(loaded.dtypes)["Plant"] == "string"
    assert {r.Plant for r in loaded.select("Plant").distinct().collect()} <= {"1010", "1020"}


def test_continuous_stream_applies_pages_as_they_land(spark, scratch):
    source = data_dir("sf0.001")
    landing = str(scratch / "landing_continuous")
    changes = read_landed(spark, source, "product_changes")
    first = changes.orderBy("page_no", "page_row").limit(40)
    first.write.mode("errorifexists").parquet(f"{landing}/p1")
    state = fresh_stream_state(spark)
    query = stream.start_product_change_stream(spark, source, every="1 second", changes_path=landing, **state)
    try:
        query.processAllAvailable()
        changes.exceptAll(first).write.mode("errorifexists").parquet(f"{landing}/p2")
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(stream.committed_snapshots(spark, stream.snapshots_of(state["checkpoint"]))) == 2
    expected = duck_rows(duck_for(source), sqltext.load("product_change_stream"))[1]
    assert_same_bag(spark_rows(stream.latest_snapshot(spark, stream.snapshots_of(state["checkpoint"]))), expected, "continuous stream")


def _exchange_inputs(plan: str, keys: str) -> str:
    """The plan text of the operator directly below the first exchange on ``keys``."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(" + keys in line:
            return lines[i + 1]
    raise AssertionError(f"no exchange on {keys}")


@pytest.mark.parametrize("name, keys", [
    ("stock_type_pivot", "Material#"),
    ("sales_demand", "Material#"),
    ("first_row_per_key", "Product#"),
    ("dedupe_by_key", "BillingDocument#"),
])
def test_hot_keys_are_combined_before_they_move(spark, name, keys):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        getattr(jobs, name)(spark, data_dir("sf0.001")).explain()
    below = _exchange_inputs(buf.getvalue(), keys)
    assert "HashAggregate" in below or "ObjectHashAggregate" in below or "SortAggregate" in below
    assert "partial_" in below


def test_command_line_lists_every_job():
    from stockwise.__main__ import available_jobs

    names = set(available_jobs())
    for job in ("availability_mart", "inventory_balances", "staging_full_load", "keyset_paged_scan",
                "keyed_upsert", "product_change_stream", "date_dimension"):
        assert job in names
