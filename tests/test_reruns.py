"""Second runs, damaged input and staging tables as input: each gives the right rows or fails."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from support import AS_OF, assert_same_bag, data_dir, spark_rows
from stockwise.functions.dates import epoch_to_date, epoch_to_timestamp
from stockwise.plans import demand, jobs, staging
from stockwise.schemas import SALES_ORDERS
from stockwise.sinks.tables import replace_table
from stockwise.sources.landed import read_landed, read_table
from stockwise.sources.odata import read_json_pages
from stockwise.streaming import product_changes as stream


def test_replaced_table_is_one_table(spark, scratch):
    path = str(scratch / "REPLACED_Table")
    replace_table(spark.range(5), path)
    replace_table(spark.range(3), path)
    assert spark.table("REPLACED_Table").count() == read_table(spark, path).count() == 3
    with pytest.raises(AnalysisException):
        spark.read.parquet(path).count()


def test_stream_starts_anew_when_extracts_are_landed_again(spark, scratch):
    folder = scratch / "landed-again"
    folder.mkdir()
    counts = []
    for source in ("sf0.001", "sf0.01"):
        for name in ("products.parquet", "product_changes.parquet"):
            shutil.copyfile(f"{data_dir(source)}/{name}", folder / name)
        rows = stream.product_change_stream(spark, str(folder))
        both = [read_landed(spark, str(folder), n).select("Product") for n in ("products", "product_changes")]
        counts.append((rows.count(), both[0].union(both[1]).distinct().count()))
    assert all(found == expected for found, expected in counts) and counts[0] != counts[1]


def test_damaged_page_fails_in_both_modes(spark, scratch):
    # Made-up pages: a whole one, one without the envelope, and one cut off in the middle.
    whole, other, cut = '{"d":{"results":[{"SalesOrder":"1"}]}}', '{"error":"none"}', '{"d":{"results":[{"SalesOrder":"2"'
    (scratch / "good-pages").write_text(f"{whole}\n{other}\n")
    (scratch / "cut-pages").write_text(f"{whole}\n{cut}\n")
    assert read_json_pages(spark, str(scratch / "good-pages"), SALES_ORDERS, lenient=True).count() == 1
    for lenient in (True, False):
        with pytest.raises(Exception, match="(?i)malformed"):
            read_json_pages(spark, str(scratch / "cut-pages"), SALES_ORDERS, lenient=lenient).collect()


def test_date_columns_may_be_decoded_already(spark):
    df = spark.createDataFrame([("/Date(86400000)/", "/Date(0)/\n", 5)], "text string, newline string, number int")
    df = df.withColumn("decoded", epoch_to_timestamp("text"))
    row = df.select(epoch_to_date("decoded").alias("a"), epoch_to_date("text").alias("b"), epoch_to_date("newline").alias("c")).first()
    assert (row.a, row.b, row.c) == (dt.date(1970, 1, 2), dt.date(1970, 1, 2), None)
    with pytest.raises(Exception, match="timestamp expected"):
        df.select(epoch_to_date("number")).collect()


def test_future_demand_is_the_same_from_staging_tables(spark, scratch):
    source, target = data_dir("sf0.01"), str(scratch / "staged-models")
    staging.staging_full_load(spark, source, target_dir=target).collect()
    landed = spark_rows(jobs.future_demand(spark, source, as_of=AS_OF))
    assert landed
    orders, items = spark.table("STG_SalesOrder"), read_landed(spark, source, "sales_order_items")
    assert_same_bag(spark_rows(demand.future_demand(items, orders, AS_OF)), landed, "future demand from staging")
    assert orders.filter(F.col("RequestedDeliveryDate").isNotNull()).count()
