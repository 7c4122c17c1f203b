"""Jobs agree with their reference SQL on the landed test tables, odd rows included."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest

from support import AS_OF, assert_same_bag, fresh_stream_state
from stockwise.plans import jobs, staging
from stockwise.schemas import BILLING_ITEM_COLUMNS
from stockwise.sinks import jobs as sink_jobs
from stockwise.sources import jobs as source_jobs
from stockwise.streaming import product_changes

PLANTS = ["1010", "1020", "1030", "1100", "1200", "2010", "2020", "210A", "3000", "3100", "4000", "4010", "5000"]
LAST_RUN = dt.datetime(2025, 6, 30)
DENY = ["__metadata.id", "__metadata.uri", "__metadata.type", "NoSuchColumn"]


def _billing_extract(spark, source):
    """The billing part of the sales and billing extract, in the columns that the SQL states."""
    billing = staging.sales_billing_extract(spark, source).filter("Entity = 'billing_items'")
    timed = [*BILLING_ITEM_COLUMNS, "CreationTime_td", "CreationDateTime"]
    return billing.select(*timed)


# query name -> (job of (spark, folder), SQL parameters)
CASES = {
    "schedule_line_rollup": (jobs.schedule_line_rollup, {}),
    "item_schedule_left_join": (jobs.item_schedule_left_join, {}),
    "item_header_join": (jobs.item_header_join, {}),
    "dated_fallback_sum": (partial(jobs.dated_fallback_sum, as_of=AS_OF), {"as_of": AS_OF}),
    "null_safe_totals": (jobs.null_safe_totals, {}),
    "purchase_schedule_inner_join": (jobs.purchase_schedule_inner_join, {}),
    "as_of_filter": (partial(jobs.as_of_filter, as_of=AS_OF), {"as_of": AS_OF}),
    "purchase_delivery_tracking": (jobs.purchase_delivery_tracking, {}),
    "order_billing_status": (jobs.order_billing_status, {}),
    "product_history": (product_changes.product_history, {}),
    "first_row_per_key": (jobs.first_row_per_key, {}),
    "hierarchy_prefix_join": (jobs.hierarchy_prefix_join, {}),
    "code_flag_filter": (jobs.code_flag_filter, {}),
    "attribute_lookup_join": (jobs.attribute_lookup_join, {}),
    "hierarchy_map_load": (jobs.hierarchy_map_load, {}),
    "hierarchy_coverage_audit": (jobs.hierarchy_coverage_audit, {}),
    "product_master": (jobs.product_master, {}),
    "distinct_rows": (jobs.distinct_rows, {}),
    "dedupe_by_key": (jobs.dedupe_by_key, {}),
    "composite_keyset_scan": (source_jobs.composite_keyset_scan, {}),
    "key_uniqueness_check": (jobs.key_uniqueness_check, {}),
    "sort_by_key": (jobs.sort_by_key, {}),
    "top_n_after_cursor": (partial(jobs.top_n_after_cursor, cursor="GA00000000", n=1000),
                           {"cursor": "GA00000000", "n": 1000}),
    "head_sample": (partial(jobs.head_sample, n=1000), {"n": 1000}),
    "org_range_filter": (jobs.org_range_filter, {}),
    "blank_filter": (jobs.blank_filter, {}),
    "quantity_casts": (jobs.quantity_casts, {}),
    "calendar_attributes": (jobs.calendar_attributes, {}),
    "fiscal_year": (jobs.fiscal_year, {}),
    "date_dimension": (jobs.date_dimension, {}),
    "scrub_text": (jobs.scrub_text, {}),
    "projected_entity_scan": (partial(source_jobs.projected_entity_scan, columns=["ProductType", "ProductGroup"]), {}),
    "product_incremental_extract": (partial(jobs.product_incremental_extract, last_run=LAST_RUN),
                                    {"last_run": LAST_RUN}),
    "keyset_paged_scan": (source_jobs.keyset_paged_scan, {}),
    "replace_table_load": (sink_jobs.replace_table_load, {}),
    "chunked_append": (sink_jobs.chunked_append, {}),
    "plant_stock_load": (partial(staging.plant_stock_load, plants=PLANTS), {"plants": PLANTS}),
    "create_typed_table": (sink_jobs.create_typed_table, {}),
    "keyed_upsert": (sink_jobs.keyed_upsert, {}),
    "product_change_stream": (lambda spark, src: product_changes.run_product_change_stream(
        spark, src, **fresh_stream_state(spark)), {}),
    "flatten_nested": (staging.flatten_nested, {}),
    "drop_protocol_columns": (staging.drop_protocol_columns, {}),
    "drop_listed_columns": (partial(staging.drop_listed_columns, names=DENY), {}),
    "drop_empty_columns": (staging.drop_empty_columns, {}),
    "prepare_staging": (staging.prepare_staging, {}),
    "decode_epoch_dates": (staging.decode_epoch_dates, {}),
    "parse_suffix_dates": (staging.parse_suffix_dates, {}),
    "parse_time_durations": (staging.parse_time_durations, {}),
    "combine_date_time": (staging.combine_date_time, {}),
    "column_profile": (staging.column_profile, {}),
    "billing_extract": (_billing_extract, {}),
    "infer_types_by_name": (staging.infer_types_by_name, {}),
    "infer_types_by_length": (staging.infer_types_by_length, {}),
    "sanitized_bulk_export": (sink_jobs.sanitized_bulk_export, {}),
    "delimited_export": (sink_jobs.delimited_export, {}),
}


# Stored staging table -> reference SQL of its rows.
STAGED = {
    "STG_SalesOrder": "staged_sales_orders",
    "STG_BillingItem": "staged_billing_items",
    "STG_MaterialStock": "staged_stock_lines",
}


def test_sales_and_billing_extract_holds_all_entities_and_counts_their_keys(spark, scratch):
    # Made-up orders: one landed twice as it is, one with two versions, and a billing item fetched twice.
    landed = str(scratch / "sales-and-billing")
    orders = [("1", "/Date(86400000)/"), ("1", "/Date(86400000)/"), ("2", "/Date(0)/"), ("2", None), (None, None)]
    tables = {
        "sales_orders": (orders, "SalesOrder string, CreationDate string"),
        "sales_order_items": ([("1", "10"), ("1", "20")], "SalesOrder string, SalesOrderItem string"),
        "billing_items": (
            [("9", "10", "PT1H0M0S", "/Date(0)/", 0, 0), ("9", "10", "PT2H0M0S", "/Date(0)/", 1, 0)],
            "BillingDocument string, BillingDocumentItem string, CreationTime string, CreationDate string, page_no long, page_row int",
        ),
        "profit_centers": ([("P1",), ("P2",), ("P3",)], "ProfitCenter string"),
        "profit_center_texts": (
            [("P1", "DE", "Ventil"), ("P1", "EN", "Valve"), ("P2", "DE", "Lampe"), ("P9", "EN", "None")],
            "ProfitCenter string, Language string, ProfitCenterName string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{landed}/{name}.parquet")
    got = staging.sales_billing_extract(spark, landed)
    document = "coalesce(SalesOrder, BillingDocument, ProfitCenter) AS document"
    rows = got.selectExpr("Entity", document, "day(CreationDate) AS day", "hour(CreationDateTime) AS hour", "KeyRows").collect()
    assert_same_bag([tuple(r) for r in rows], [
        ("sales_orders", "1", 2, None, 2), ("sales_orders", "2", 1, None, 2), ("sales_orders", "2", None, None, 2),
        ("sales_orders", None, None, None, 1), ("sales_order_items", "1", None, None, 1), ("sales_order_items", "1", None, None, 1),
        ("billing_items", "9", 1, 1, 2),
        *[("profit_centers", p, None, None, 1) for p in ("P1", "P2", "P3")],
    ], "sales and billing extract")
    names = got.filter("Entity = 'profit_centers'").select("ProfitCenter", "ProfitCenterName").collect()
    assert {tuple(r) for r in names} == {("P1", "Valve"), ("P2", "Lampe"), ("P3", None)}
