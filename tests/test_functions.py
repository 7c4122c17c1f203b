"""Scalar expressions and data-dependent cleaning steps on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stockwise.functions import dates, quantities, text
from stockwise.operators import cleaning, profiling
from stockwise.operators.filters import org_range_filter


def one_column(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_epoch_text_decoding(spark):
    df = one_column(spark, ["/Date(1700000000000)/", "/Date(1700000000123+0060)/", "/Date(-86400000)/",
                            "/Date(253402214400000)/", "/Date(abc)/", None])
    got = [r[0] for r in df.select(dates.epoch_to_timestamp("v")).collect()]
    assert got == [dt.datetime(2023, 11, 14, 22, 13, 20), dt.datetime(2023, 11, 14, 22, 13, 20, 123000),
                   dt.datetime(1969, 12, 31), dt.datetime(9999, 12, 31), None, None]


def test_epoch_decoding_does_not_depend_on_session_zone(spark):
    df = one_column(spark, ["/Date(1700000000000)/"])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(dates.epoch_to_timestamp("v")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == dt.datetime(2023, 11, 14, 22, 13, 20)


def test_epoch_share_is_strict(spark):
    four_of_five = one_column(spark, ["/Date(0)/"] * 4 + ["x"])
    five_of_six = one_column(spark, ["/Date(0)/"] * 5 + ["x"])
    assert cleaning.epoch_columns(four_of_five) == []
    assert cleaning.epoch_columns(five_of_six) == ["v"]
    decoded, _ = cleaning.decode_epoch_dates(five_of_six)
    assert sorted((r[0] is None) for r in decoded.collect()) == [False] * 5 + [True]


@pytest.mark.parametrize("n", [5, 10, 15, 35, 45, 55, 65, 95])
def test_epoch_share_boundary_is_exact(spark, n):
    exactly = one_column(spark, ["/Date(0)/"] * (4 * n // 5) + ["x"] * (n - 4 * n // 5))
    one_more = one_column(spark, ["/Date(0)/"] * (4 * n // 5 + 1) + ["x"] * (n - 4 * n // 5 - 1))
    assert cleaning.epoch_columns(exactly) == []
    assert cleaning.epoch_columns(one_more) == ["v"]


def test_all_null_column_is_not_decoded(spark):
    assert cleaning.epoch_columns(one_column(spark, [None, None])) == []


def test_duration_and_combined_date_time(spark):
    df = spark.createDataFrame([("/Date(1699920000000)/", "PT13H05M09S"), ("/Date(1699920000000)/", "PT25H99M"),
                                (None, "PT01H00M00S")], "CreationDate string, CreationTime string")
    out = cleaning.combine_date_time(cleaning.parse_time_durations(df)).collect()
    assert out[0].CreationTime_td == dt.timedelta(hours=13, minutes=5, seconds=9)
    assert out[0].CreationDateTime == dt.datetime(2023, 11, 14, 13, 5, 9)
    assert out[1].CreationTime_td is None and out[1].CreationDateTime is None
    assert out[2].CreationDateTime is None


def test_existing_date_time_column_is_not_overwritten(spark):
    df = spark.createDataFrame([("/Date(0)/", "PT01H00M00S", "keep")],
                               "XDate string, XTime string, XDateTime string")
    assert cleaning.combine_date_time(df).first().XDateTime == "keep"


def test_suffix_dates_accept_iso_text(spark):
    df = spark.createDataFrame([("2024-03-01",), ("2024-03-01 10:11:12",), ("/Date(0)/",), ("March",)],
                               "SomeDate string")
    got = [r[0] for r in cleaning.parse_suffix_dates(df).collect()]
    assert got == [dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1, 10, 11, 12), dt.datetime(1970, 1, 1), None]


def test_calendar_and_fiscal_year(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2024, 3, 31),), (dt.date(2024, 4, 1),)], "d date")
    attrs = dates.calendar_columns("d")
    rows = df.select(*[c.alias(n) for n, c in attrs.items()], dates.fiscal_year("d").alias("fy")).collect()
    assert (rows[0].day_of_week, rows[0].week_of_year, rows[0].day_name, rows[0].is_weekend) == (6, 53, "Sunday", 1)
    assert [r.fy for r in rows[1:]] == [2023, 2024]


def test_date_dimension_defaults(spark):
    from stockwise.sources.calendar import date_dimension

    dim = date_dimension(spark)
    assert dim.count() == 7671
    assert dim.filter("is_weekend = 1").count() == 2192
    assert dim.agg(F.min("fiscal_year"), F.max("fiscal_year")).first() == (2019, 2040)


def test_quantity_rounding_and_malformed_text(spark):
    df = one_column(spark, ["2.500", "-2.500", "2.499", None])
    got = [r[0] for r in df.select(quantities.to_quantity("v", scale=0)).collect()]
    assert got == [Decimal(3), Decimal(-3), Decimal(2), None]
    with pytest.raises((PySparkException, Py4JJavaError)):
        one_column(spark, ["12,5"]).select(quantities.to_quantity("v")).collect()


def test_committed_else_ordered(spark):
    df = spark.createDataFrame([(Decimal("0"), Decimal("5")), (None, Decimal("6")), (Decimal("2"), Decimal("7"))],
                               "c decimal(18,3), o decimal(18,3)")
    got = [r[0] for r in df.select(quantities.committed_else_ordered("c", "o")).collect()]
    assert got == [Decimal(5), Decimal(6), Decimal(2)]


def test_blank_means_null_empty_or_spaces_only(spark):
    df = one_column(spark, [None, "", " ", "   ", "\t", " a "])
    assert [r[0] for r in df.select(text.is_blank("v")).collect()] == [True, True, True, True, False, False]


def test_scrub_text(spark):
    # Made-up text with a carriage return and a line feed.
    df = one_column(spark, ["a\r\nb", None, "x\ty"])
    assert [r[0] for r in df.select(text.scrub("v")).collect()] == ["a  b", "", "x\ty"]


def test_org_range_is_text(spark):
    df = one_column(spark, ["7499", "7500", "750B", "7599", "7600", None], name="SalesOrganization")
    assert [r[0] for r in org_range_filter(df).collect()] == ["7500", "750B", "7599"]


def test_drop_empty_columns_keeps_spaces_and_empty_frames(spark):
    df = spark.createDataFrame([("", " "), (None, " ")], "a string, b string")
    assert cleaning.drop_empty_columns(df).columns == ["b"]
    empty = spark.createDataFrame([], "a string, b string")
    assert cleaning.drop_empty_columns(empty).columns == ["a", "b"]


def test_drop_listed_columns_ignores_absent_names(spark):
    df = spark.createDataFrame([(1, 2)], "`x.y` int, z int")
    assert cleaning.drop_listed_columns(df, ["x.y", "nope"]).columns == ["z"]


def test_length_based_widths(spark):
    values = {"a": "x" * 10, "b": "x" * 31, "c": "x" * 980, "d": "x" * 981, "e": None}
    df = spark.createDataFrame([tuple(values.values())], ", ".join(f"{k} string" for k in values))
    got = {r.column_name: (r.sql_type, r.width) for r in profiling.infer_types_by_length(df).collect()}
    assert got == {"a": ("VARCHAR(50)", 50), "b": ("VARCHAR(51)", 51), "c": ("VARCHAR(1000)", 1000),
                   "d": ("VARCHAR(MAX)", None), "e": ("VARCHAR(70)", 70)}


def test_name_based_widths(spark):
    df = spark.createDataFrame([("d" * 1001, "p" * 101)], "ProductDescription string, Plant string")
    got = {r.column_name: (r.width, r.too_long) for r in profiling.infer_types_by_name(df).collect()}
    assert got == {"ProductDescription": (1000, 1), "Plant": (100, 1)}
