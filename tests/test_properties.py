"""Properties: results do not depend on partitioning, upserts are idempotent, null-safe lookup is opt-in."""

from __future__ import annotations

import pytest

from support import assert_same_bag, data_dir, spark_rows
from stockwise.plans import jobs, products
from stockwise.sinks import jobs as sink_jobs


@pytest.mark.parametrize("name", ["inventory_balances", "sales_demand", "product_dimension", "dedupe_by_key"])
def test_results_do_not_depend_on_shuffle_partitions(spark, name):
    source = data_dir("odd")
    job = getattr(jobs, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(job(spark, source))
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = spark_rows(job(spark, source))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_bag(many, one, name)


def test_upserting_the_same_batch_twice_gives_the_same_table(spark, scratch):
    source = data_dir("odd")
    target = str(scratch / "upsert-twice")
    first = spark_rows(sink_jobs.keyed_upsert(spark, source, target_dir=target))
    second = spark_rows(sink_jobs.keyed_upsert(spark, source, target_dir=target))
    assert_same_bag(second, first, "second upsert")
    products_count = spark.read.parquet(f"{source}/products.parquet").select("Product").distinct().count()
    changed = spark.read.parquet(f"{source}/product_changes.parquet").select("Product")
    new_keys = changed.subtract(spark.read.parquet(f"{source}/products.parquet").select("Product")).count()
    assert len(first) == products_count + new_keys


def test_null_safe_lookup_is_opt_in(spark):
    # Made-up items and products, one item without a material.
    items = spark.createDataFrame([("S1", "10", "M1"), ("S1", "20", None)],
                                  "SalesOrder string, SalesOrderItem string, Material string")
    prods = spark.createDataFrame([("M1", "FERT", "G1", "PC"), (None, "DIEN", "G9", "EA")],
                                  "Product string, ProductType string, ProductGroup string, BaseUnit string")
    plain = {r.SalesOrderItem: r.ProductType for r in products.attribute_lookup_join(items, prods).collect()}
    safe = {r.SalesOrderItem: r.ProductType
            for r in products.attribute_lookup_join(items, prods, null_safe=True).collect()}
    assert plain == {"10": "FERT", "20": None}
    assert safe == {"10": "FERT", "20": "DIEN"}
