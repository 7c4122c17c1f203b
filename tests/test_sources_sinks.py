"""Readers and writers: paging is lossless at any page size, pages and files round-trip, sinks obey their laws."""

from __future__ import annotations

import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from support import assert_same_bag, data_dir, spark_rows
from stockwise.operators.ordering import top_n_after_cursor
from stockwise.schemas import HIERARCHY_MAP, SALES_ORDERS
from stockwise.sinks import exports
from stockwise.sinks.tables import append_rows, create_empty_version, list_versions, replace_table
from stockwise.sources import jobs as source_jobs
from stockwise.sources.delimited import read_delimited_csv, write_delimited_csv
from stockwise.sources.landed import read_landed, read_table, without_metadata
from stockwise.sources.odata import read_json_pages, write_json_pages


@pytest.fixture()
def out(scratch):
    return str(scratch / "out" / uuid.uuid4().hex)


def test_key_order_scan_returns_every_row_once(spark):
    source = data_dir("sf0.001")
    expected = spark_rows(without_metadata(read_landed(spark, source, "sales_order_items")))
    scanned = source_jobs.keyset_paged_scan(spark, source)
    assert_same_bag(spark_rows(scanned), expected, "key order scan")
    keys = [(r.SalesOrder, r.SalesOrderItem) for r in scanned.collect()]
    assert keys == sorted(keys)


@pytest.mark.parametrize("page_size", [1, 2, 3, 5000])
def test_pages_of_any_size_add_up_to_the_whole(spark, page_size):
    # Orders spread over several pages: a cursor on the order alone would lose the rest of its items.
    rows = [("1", "10"), ("1", "20"), ("1", "30"), ("2", "10"), ("3", "10"), ("3", "20")]
    df = spark.createDataFrame(rows[::-1], "a string, b string")
    seen, cursor = [], ("", "")
    while page := top_n_after_cursor(df, ["a", "b"], cursor, page_size).collect():
        seen += [tuple(r) for r in page]
        cursor = seen[-1]
    assert seen == rows


def test_composite_scan_keeps_the_first_fetched_copy(spark, scratch):
    landed = str(scratch / uuid.uuid4().hex)
    rows = [("1", "20", "old", 0, 1), ("1", "20", "new", 1, 0), ("1", "10", None, 0, 0), ("2", "10", "x", 0, 3), ("2", "10", "x", 0, 3)]
    schema = "BillingDocument string, BillingDocumentItem string, Material string, page_no long, page_row int"
    spark.createDataFrame(rows, schema).write.parquet(f"{landed}/billing_items.parquet")
    got = source_jobs.composite_keyset_scan(spark, landed).select("BillingDocument", "BillingDocumentItem", "Material")
    assert [tuple(r) for r in got.collect()] == [("1", "10", None), ("1", "20", "old"), ("2", "10", "x")]


def test_json_pages_round_trip_and_envelope_check(spark, out):
    headers = read_landed(spark, data_dir("odd"), "sales_orders")
    write_json_pages(headers, f"{out}/pages", page_size=300)
    assert all(len(r.value) > 0 for r in spark.read.text(f"{out}/pages").collect())
    back = read_json_pages(spark, f"{out}/pages", SALES_ORDERS)
    assert_same_bag(spark_rows(back), spark_rows(headers), "json pages")
    # An empty page and a made-up error page without the envelope.
    spark.createDataFrame([('{"d": {"results": []}}',), ('{"error": "no envelope"}',)], "value string") \
        .write.mode("overwrite").text(f"{out}/more")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_json_pages(spark, f"{out}/*", SALES_ORDERS).collect()
    assert read_json_pages(spark, f"{out}/*", SALES_ORDERS, lenient=True).count() == headers.count()


def test_hierarchy_sheet_round_trip(spark, out):
    sheet = read_landed(spark, data_dir("odd"), "hierarchy_map")
    write_delimited_csv(sheet, out)
    back = read_delimited_csv(spark, out, HIERARCHY_MAP)
    blanked = sheet.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in sheet.columns])
    assert_same_bag(spark_rows(back), spark_rows(blanked), "hierarchy csv")


def test_replace_writes_versions_and_append_accumulates(spark, out):
    items = without_metadata(read_landed(spark, data_dir("sf0.001"), "sales_order_items"))
    n = items.count()
    replace_table(items, f"{out}/replaced")
    assert replace_table(items, f"{out}/replaced").count() == n
    assert read_table(spark, f"{out}/replaced").count() == n
    assert len(list_versions(spark, f"{out}/replaced")) == 2
    version = create_empty_version(items, f"{out}/appended")
    assert spark.read.parquet(version).count() == 0
    assert append_rows(items, version, chunk_size=100).count() == n
    assert append_rows(items, version, chunk_size=7).count() == 2 * n


def test_exports_never_write_into_an_existing_folder(spark, out):
    items = without_metadata(read_landed(spark, data_dir("sf0.001"), "sales_order_items"))
    exports.delimited_export(items, out)
    with pytest.raises((PySparkException, Py4JJavaError)):
        exports.delimited_export(items, out)
    assert exports.export_folder(out, "x") != exports.export_folder(out, "x")


def test_chunked_export_laws(spark, out):
    stock = without_metadata(read_landed(spark, data_dir("sf0.01"), "stock_lines"))
    exports.sanitized_bulk_export(stock, out, chunk_size=1000)
    files = exports.exported_files(spark, out).collect()
    assert all(1 <= f.file_rows <= 1000 for f in files)
    assert sum(f.file_rows for f in files) == stock.count()
    back = exports.read_delimited(spark, out, exports.all_text_schema(stock.columns), header=False,
                                  empty_as_null=False)
    assert_same_bag(spark_rows(back), spark_rows(exports.scrub_all(stock)), "bulk export")


def test_delimited_export_quotes_separators(spark, out):
    # Made-up values holding the separator, a quote and a line break.
    df = spark.createDataFrame([("a|b", 'say "hi"', "x\ny", "  pad  ", None, "")],
                               "c1 string, c2 string, c3 string, c4 string, c5 string, c6 string")
    exports.delimited_export(df, out)
    back = exports.read_delimited(spark, out, df.schema, header=True).first()
    assert tuple(back) == ("a|b", 'say "hi"', "x\ny", "  pad  ", None, None)


def test_a_damaged_file_fails_the_scan_even_if_the_session_skips_such_files(spark, scratch):
    landed = scratch / uuid.uuid4().hex
    (landed / "sales_order_items.parquet").mkdir(parents=True)
    (landed / "sales_order_items.parquet" / "part-0.parquet").write_text("made-up damage: this is no Parquet file")
    before = spark.conf.get("spark.sql.files.ignoreCorruptFiles")
    spark.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    try:
        with pytest.raises((PySparkException, Py4JJavaError)):
            source_jobs.keyset_paged_scan(spark, str(landed)).collect()
    finally:
        spark.conf.set("spark.sql.files.ignoreCorruptFiles", before)


def test_staging_load_fails_when_an_extract_cannot_be_read(spark, scratch):
    from stockwise.plans.staging import staging_full_load

    empty = scratch / "no-extracts"
    empty.mkdir(exist_ok=True)
    with pytest.raises((PySparkException, Py4JJavaError)):
        staging_full_load(spark, str(empty), target_dir=str(scratch / "staging-out"))


def test_conditions_on_a_key_order_scan_reach_the_files(spark, capsys):
    source = data_dir("sf0.01")
    wanted = (F.col("ProductionPlant") == "1100") & (F.col("SalesOrderItem") >= "20")
    scanned = source_jobs.keyset_paged_scan(spark, source).filter(wanted)
    assert_same_bag(spark_rows(scanned), spark_rows(without_metadata(read_landed(spark, source, "sales_order_items")).filter(wanted)), "filtered")
    scanned.explain()
    assert "EqualTo(ProductionPlant,1100)" in capsys.readouterr().out


def test_rows_with_null_key_parts_are_read_once(spark, scratch):
    # Made-up keys, some with a NULL part.
    landed = str(scratch / uuid.uuid4().hex)
    rows = [("1", "10"), ("3", None), ("4", None), (None, "20"), ("5", "30"), ("3", "40"), (None, None)]
    spark.createDataFrame(rows, "SalesOrder string, SalesOrderItem string").write.parquet(f"{landed}/sales_order_items.parquet")
    got = source_jobs.keyset_paged_scan(spark, landed).select("SalesOrder", "SalesOrderItem")
    assert_same_bag([tuple(r) for r in got.collect()], rows, "null key parts")
