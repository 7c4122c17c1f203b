"""Expressions against plain-Python versions on generated inputs, many values per Spark job."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockwise.functions import dates, quantities
from stockwise.operators.ordering import after_cursor

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
EPOCH_ZERO = dt.datetime(1970, 1, 1)


@SETTINGS
@given(st.lists(st.integers(min_value=-62135596800000, max_value=253402300799999), min_size=1, max_size=40),
       st.sampled_from(["", "+0000", "+0060", "-0130"]))
def test_epoch_text_matches_python(spark, millis, suffix):
    df = spark.createDataFrame([(f"/Date({m}{suffix})/",) for m in millis], "v string")
    got = [r[0] for r in df.select(dates.epoch_to_timestamp("v")).collect()]
    assert got == [EPOCH_ZERO + dt.timedelta(milliseconds=m) for m in millis]


@SETTINGS
@given(st.lists(st.decimals(min_value=-10**9, max_value=10**9, places=3, allow_nan=False, allow_infinity=False),
                min_size=1, max_size=40))
def test_quantity_rounding_matches_python(spark, values):
    df = spark.createDataFrame([(f"{v:.3f}",) for v in values], "v string")
    got = [r[0] for r in df.select(quantities.to_quantity("v", scale=0)).collect()]
    assert got == [v.quantize(Decimal(1), rounding=ROUND_HALF_UP) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99), st.integers(0, 99)), min_size=1, max_size=40))
def test_durations_match_python(spark, parts):
    df = spark.createDataFrame([(f"PT{h:02d}H{m:02d}M{s:02d}S",) for h, m, s in parts], "v string")
    got = [r[0] for r in df.select(dates.duration_of("v")).collect()]
    assert got == [dt.timedelta(hours=h, minutes=m, seconds=s) for h, m, s in parts]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["1", "2", "10", "A", None]), st.sampled_from(["10", "20", "3", None])),
                min_size=1, max_size=30),
       st.tuples(st.sampled_from(["1", "2", "10", "A"]), st.sampled_from(["10", "20", "3"])))
def test_cursor_comparison_matches_python(spark, keys, cursor):
    df = spark.createDataFrame(keys, "a string, b string")
    def order(t):
        return tuple((x is None, x or "") for x in t)

    got = sorted(((r.a, r.b) for r in after_cursor(df, ["a", "b"], list(cursor)).collect()), key=order)
    want = sorted(((a, b) for a, b in keys
                   if a is not None and (a > cursor[0] or (a == cursor[0] and b is not None and b > cursor[1]))),
                  key=order)
    assert got == want


STOCK_ROW = st.tuples(
    st.sampled_from(["M1", "M2", "M3"]),                       # few materials, so some are hot
    st.sampled_from(["P1", "P2"]),
    st.sampled_from(["WA00", "WB00", "WA10", "", " ", None]),  # blank locations in every form
    st.sampled_from(["PC", "SET"]),
    st.sampled_from(["01", "02", "04", "07", "10", "03", "", None]),
    st.one_of(st.none(), st.decimals(min_value=-50, max_value=50, places=1, allow_nan=False,
                                     allow_infinity=False).map(lambda d: f"{d:.3f}")),
    st.sampled_from(["B1", "B2"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(STOCK_ROW, min_size=1, max_size=40), st.integers(min_value=0, max_value=3))
def test_stock_pivot_matches_reference_sql_on_generated_stock(spark, rows, copies):
    import duckdb
    import pandas as pd

    from stockwise import schemas
    from stockwise.plans import inventory, sqltext
    from support import assert_same_bag, spark_rows, _norm

    records = []
    for m, p, loc, unit, kind, qty, batch in rows + rows[:copies]:   # some exact copies
        records.append({"Material": m, "Plant": p, "StorageLocation": loc, "Batch": batch, "Supplier": "",
                        "Customer": "", "WBSElementInternalID": "", "SDDocument": "", "SDDocumentItem": "",
                        "InventorySpecialStockType": "", "InventoryStockType": kind, "MaterialBaseUnit": unit,
                        "MatlWrhsStkQtyInMatlBaseUnit": qty})
    cols = list(schemas.STOCK_COLUMNS)
    stock = spark.createDataFrame([tuple(r[c] for c in cols) + (None,) for r in records], schemas.STOCK_LINES)
    con = duckdb.connect()
    con.register("stock_lines", pd.DataFrame(records, columns=cols).astype(object))
    for name, fn in [("stock_type_pivot", inventory.stock_type_pivot)]:
        rel = con.sql(sqltext.load(name))
        expected = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
        assert_same_bag(spark_rows(fn(stock)), expected, name)


QTY = st.one_of(st.none(), st.decimals(min_value=0, max_value=99, places=3, allow_nan=False,
                                       allow_infinity=False).map(lambda d: f"{d:.3f}"))
ITEM_ROW = st.tuples(st.sampled_from(["S1", "S2", "S3"]), st.sampled_from(["10", "20", "30"]),
                     st.sampled_from(["M1", "M2"]), st.sampled_from(["L1", "", None]), QTY,
                     st.sampled_from(["", " ", None, "Z1"]))
LINE_ROW = st.tuples(st.sampled_from(["S1", "S2", "S3", "S9"]), st.sampled_from(["10", "20", "30"]),
                     QTY, QTY, QTY, QTY)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ITEM_ROW, min_size=1, max_size=20, unique_by=lambda r: (r[0], r[1])),
       st.lists(LINE_ROW, max_size=30))
def test_item_schedule_join_matches_reference_sql_on_generated_orders(spark, items, lines):
    import duckdb
    import pandas as pd

    from stockwise import schemas
    from stockwise.plans import demand, sqltext
    from support import assert_same_bag, spark_rows, _norm

    item_cols, line_cols = list(schemas.SALES_ITEM_COLUMNS), list(schemas.SALES_LINE_COLUMNS)
    item_recs = [dict(zip(item_cols, (o, i, "TAN", "", m, "P1", loc, q, "PC", rej, "0.000")))
                 for o, i, m, loc, q, rej in items]
    line_recs = [dict(zip(line_cols, (o, i, str(n), None, None, "PC", a, b, c, d)))
                 for n, (o, i, a, b, c, d) in enumerate(lines)]
    item_df = spark.createDataFrame([tuple(r[c] for c in item_cols) + (None,) for r in item_recs],
                                    schemas.SALES_ORDER_ITEMS)
    line_df = spark.createDataFrame([tuple(r[c] for c in line_cols) + (None,) for r in line_recs],
                                    schemas.SALES_SCHEDULE_LINES)
    con = duckdb.connect()
    con.register("sales_order_items", pd.DataFrame(item_recs, columns=item_cols).astype(object))
    con.register("sales_schedule_lines", pd.DataFrame(line_recs, columns=line_cols).astype(object))
    for name, fn in [("item_schedule_left_join", demand.item_schedule_left_join)]:
        expected = [tuple(_norm(x) for x in r) for r in con.sql(sqltext.load(name)).fetchall()]
        assert_same_bag(spark_rows(fn(item_df, line_df)), expected, name)


PO_ITEM = st.tuples(st.sampled_from(["PO1", "PO2", "PO3"]), st.sampled_from(["10", "20"]),
                    st.sampled_from(["M1", "M2"]), st.sampled_from(["L1", "", None]),
                    st.sampled_from([True, False, None]))
PO_LINE = st.tuples(st.sampled_from(["PO1", "PO2", "PO3", "PO9"]), st.sampled_from(["10", "20"]),
                    st.one_of(st.none(), st.sampled_from(["2025-06-30", "2025-07-01", "2025-07-02"])),
                    QTY.filter(lambda q: q is not None), st.one_of(QTY, st.just("0.000")))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(PO_ITEM, min_size=1, max_size=12, unique_by=lambda r: (r[0], r[1])), st.lists(PO_LINE, max_size=25))
def test_open_supply_matches_reference_sql_on_generated_orders(spark, items, lines):
    import duckdb
    import pandas as pd

    from stockwise import schemas
    from stockwise.plans import sqltext, supply
    from support import assert_same_bag, spark_rows, _norm

    as_of = dt.date(2025, 7, 1)

    def epoch(day):
        return None if day is None else f"/Date({int((dt.datetime.fromisoformat(day) - EPOCH_ZERO).total_seconds()) * 1000})/"

    item_cols = [f.name for f in schemas.PURCHASE_ORDER_ITEMS.fields if f.name != "__metadata"]
    line_cols = list(schemas.PURCHASE_LINE_COLUMNS)
    item_recs = [dict(zip(item_cols, (o, i, "", m, "P1", loc, "1.000", "PC", done, True, "", "0.000", "EUR")))
                 for o, i, m, loc, done in items]
    line_recs = [dict(zip(line_cols, (o, i, str(n), epoch(d), q, c, None)))
                 for n, (o, i, d, q, c) in enumerate(lines)]
    item_df = spark.createDataFrame([tuple(r[c] for c in item_cols) + (None,) for r in item_recs],
                                    schemas.PURCHASE_ORDER_ITEMS)
    line_df = spark.createDataFrame([tuple(r[c] for c in line_cols) + (None,) for r in line_recs],
                                    schemas.PURCHASE_SCHEDULE_LINES)
    con = duckdb.connect()
    con.register("purchase_order_items", pd.DataFrame(item_recs, columns=item_cols).astype(object))
    con.register("purchase_schedule_lines", pd.DataFrame(line_recs, columns=line_cols).astype(object))
    for name, fn in [("open_purchase_supply", lambda i, l: supply.open_purchase_supply(i, l, as_of)),
                     ("dated_fallback_sum", lambda i, l: supply.dated_fallback_sum(l, as_of))]:
        expected = [tuple(_norm(x) for x in r) for r in con.sql(sqltext.load(name, as_of=as_of)).fetchall()]
        assert_same_bag(spark_rows(fn(item_df, line_df)), expected, name)


SD_ROW = st.tuples(st.sampled_from(["A", "B", "C"]), st.sampled_from(["7500", "7510", None]),
                   st.sampled_from(["10", "20", None]),
                   st.sampled_from(["610001001001", "610002001001", "610009001001", "61000", "", None]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(SD_ROW, max_size=12, unique_by=lambda r: (r[0], r[1], r[2])),
       st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D"]), st.sampled_from(["EN", "DE", "en"])),
                max_size=8, unique=True))
def test_product_dimension_matches_reference_sql_on_generated_products(spark, delivery, descriptions):
    import duckdb
    import pandas as pd

    from stockwise import schemas
    from stockwise.plans import products, sqltext
    from support import assert_same_bag, spark_rows, _norm

    prod_cols = [f.name for f in schemas.PRODUCTS.fields if f.name != "__metadata"]
    prod_recs = [{c: (p if c == "Product" else False if c == "IsMarkedForDeletion" else f"{c[:2]}{p}")
                  for c in prod_cols} for p in ("A", "B", "C")]
    desc_recs = [{"Product": p, "Language": lang, "ProductDescription": f"{p}-{lang}"} for p, lang in descriptions]
    sd_cols = list(schemas.SALES_DELIVERY_COLUMNS)
    sd_recs = [{c: None for c in sd_cols} | {"Product": p, "ProductSalesOrg": o, "ProductDistributionChnl": ch,
                                             "ProductHierarchy": h} for p, o, ch, h in delivery]
    # Made-up sheet: one code with two names, one with a NULL name.
    sheet = [("610001", "ALPHA"), ("610001", "ALPHA2"), ("610002", None)]
    hier_recs = [{"PH2Number": a, "PH2Name": b, "PH3Number": a + "001", "PH3Name": "x", "PH4Number": a + "001001",
                  "PH4Name": "y"} for a, b in sheet]

    def frame(schema, recs):
        names = schema.fieldNames()
        return spark.createDataFrame([tuple(r.get(c) for c in names) for r in recs], schema)

    dim = products.product_dimension(frame(schemas.PRODUCTS, prod_recs), frame(schemas.PRODUCT_DESCRIPTIONS, desc_recs),
                                     frame(schemas.PRODUCT_SALES_DELIVERY, sd_recs), frame(schemas.HIERARCHY_MAP, hier_recs))
    con = duckdb.connect()
    con.register("products", pd.DataFrame(prod_recs).astype(object))
    con.register("product_descriptions", pd.DataFrame(desc_recs, columns=["Product", "Language", "ProductDescription"]).astype(object))
    con.register("product_sales_delivery", pd.DataFrame(sd_recs, columns=sd_cols).astype(object))
    con.register("hierarchy_map", pd.DataFrame(hier_recs).astype(object))
    expected = [tuple(_norm(x) for x in r) for r in con.sql(sqltext.load("product_dimension")).fetchall()]
    assert_same_bag(spark_rows(dim), expected, "product_dimension")


HEADER = st.tuples(st.sampled_from(["S1", "S2", "S3", "S4"]), st.sampled_from(["7499", "7500", "750B", "7599", "7600"]),
                   st.sampled_from(["A", "B", "C", "", None]),
                   st.one_of(st.none(), st.sampled_from(["2025-06-30", "2025-07-01", "2025-07-02"])))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(HEADER, min_size=1, max_size=6, unique_by=lambda r: r[0]), st.integers(min_value=0, max_value=2),
       st.lists(ITEM_ROW, min_size=1, max_size=15, unique_by=lambda r: (r[0], r[1])))
def test_future_demand_matches_reference_sql_on_generated_orders(spark, headers, copies, items):
    import duckdb
    import pandas as pd

    from stockwise import schemas
    from stockwise.plans import demand, sqltext
    from support import assert_same_bag, spark_rows, _norm

    as_of = dt.date(2025, 7, 1)

    def epoch(day):
        return None if day is None else f"/Date({int((dt.datetime.fromisoformat(day) - EPOCH_ZERO).total_seconds()) * 1000})/"

    head_cols = list(schemas.SALES_ORDER_COLUMNS)
    head_recs = [{c: None for c in head_cols} | {"SalesOrder": o, "SalesOrganization": org,
                                                 "OverallTotalDeliveryStatus": st_, "RequestedDeliveryDate": epoch(d),
                                                 "SalesOrderType": "OR", "CreationDate": "/Date(0)/"}
                 for o, org, st_, d in headers]
    head_recs += head_recs[:copies]                                    # repeated headers
    item_cols = list(schemas.SALES_ITEM_COLUMNS)
    item_recs = [dict(zip(item_cols, (o, i, "TAN", "", m, "P1", loc, q, "PC", rej, "0.000")))
                 for o, i, m, loc, q, rej in items]
    head_df = spark.createDataFrame([tuple(r[c] for c in head_cols) + (None, None) for r in head_recs],
                                    schemas.SALES_ORDERS)
    item_df = spark.createDataFrame([tuple(r[c] for c in item_cols) + (None,) for r in item_recs],
                                    schemas.SALES_ORDER_ITEMS)
    con = duckdb.connect()
    con.register("sales_orders", pd.DataFrame(head_recs, columns=head_cols).astype(object))
    con.register("sales_order_items", pd.DataFrame(item_recs, columns=item_cols).astype(object))
    for name, fn, params in [("future_demand", lambda i, h: demand.future_demand(i, h, as_of), {"as_of": as_of}),
                             ("item_header_join", demand.item_header_join, {})]:
        expected = [tuple(_norm(x) for x in r) for r in con.sql(sqltext.load(name, **params)).fetchall()]
        assert_same_bag(spark_rows(fn(item_df, head_df)), expected, name)


CHANGE = st.tuples(st.sampled_from(["A", "B", "C", "D"]), st.sampled_from([100, 200, 300]),
                   st.sampled_from([1, 2]), st.sampled_from([0, 1]), st.sampled_from([5, 6]),
                   st.sampled_from(["FERT", "HAWA", None]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CHANGE, max_size=14), st.lists(st.sampled_from([100, 200, 300]), min_size=3, max_size=3))
def test_product_versions_match_reference_sql_on_generated_changes(spark, changes, base_times):
    import duckdb
    import pandas as pd

    from stockwise import schemas
    from stockwise.plans import sqltext
    from stockwise.sinks.jobs import _change_order
    from stockwise.sinks.tables import keyed_upsert
    from stockwise.streaming.product_changes import _versioned, merge_latest
    from support import assert_same_bag, spark_rows, _norm

    cols = list(schemas.PRODUCT_COLUMNS)

    def product(p, ms, kind):
        return {c: None for c in cols} | {"Product": p, "ProductType": kind, "IsMarkedForDeletion": False,
                                          "LastChangeDateTime": f"/Date({ms}+0000)/", "BaseUnit": "PC",
                                          "CreationDate": "/Date(0)/"}

    base_recs = [product(p, ms, "BASE") for p, ms in zip(["A", "B", "C"], base_times)]
    change_recs = [product(p, ms, kind) | {"page_no": page, "page_row": row,
                                          "landed_at": dt.datetime(2025, 1, landed)}
                   for p, ms, page, row, landed, kind in changes]
    change_recs += change_recs[:2]                                      # exact repeats
    base_df = spark.createDataFrame([tuple(r[c] for c in cols) + (None,) for r in base_recs], schemas.PRODUCTS)
    change_df = spark.createDataFrame(
        [tuple(r[c] for c in cols) + (None, r["page_no"], r["page_row"], r["landed_at"]) for r in change_recs],
        schemas.PRODUCT_CHANGES)
    con = duckdb.connect()
    con.register("products", pd.DataFrame(base_recs, columns=cols).assign(__metadata=None).astype(object))
    change_pdf = pd.DataFrame(change_recs, columns=cols + ["page_no", "page_row", "landed_at"])
    change_pdf.insert(len(cols), "__metadata", None)
    con.register("product_changes", change_pdf.astype(object) if len(change_recs) else change_pdf)
    upsert = keyed_upsert(base_df, change_df, ["Product"], _change_order(), cols)
    streamed = merge_latest(_versioned(base_df, False), change_df).select(*cols)
    for name, df in [("keyed_upsert", upsert), ("product_change_stream", streamed)]:
        expected = [tuple(_norm(x) for x in r) for r in con.sql(sqltext.load(name)).fetchall()]
        assert_same_bag(spark_rows(df), expected, name)
