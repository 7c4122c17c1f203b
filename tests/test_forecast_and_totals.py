"""Demand forecast against a plain loop, and live billing totals against SQL in any split of the pages."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from support import AS_OF, assert_same_bag, data_dir, duck_for, duck_rows, fresh_stream_state, spark_rows

from stockwise.functions.dates import epoch_to_date
from stockwise.plans import jobs, sqltext
from stockwise.plans.demand import not_rejected
from stockwise.plans.forecast import demand_forecast
from stockwise.sources.landed import read_landed
from stockwise.streaming import billing_totals
from stockwise.streaming.batches import committed_snapshots


def _monthly_demand(spark, source):
    """(Material, Plant, Unit) -> months before or after the forecast date -> demand."""
    items = not_rejected(read_landed(spark, source, "sales_order_items"))
    lines = read_landed(spark, source, "sales_schedule_lines").withColumn("day", epoch_to_date("RequestedDeliveryDate"))
    series = defaultdict(lambda: defaultdict(float))
    for r in items.join(lines, ["SalesOrder", "SalesOrderItem"]).filter("day IS NOT NULL").collect():
        month = (r.day.year - AS_OF.year) * 12 + r.day.month - AS_OF.month
        series[r.Material, r.ProductionPlant, r.OrderQuantityUnit][month] += float(r.ScheduleLineOrderQuantity or 0)
    return {key: months for key, months in series.items() if min(months) < 0}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_matches_a_loop_and_is_no_worse_than_the_plain_mean(spark, folder):
    source = data_dir(folder)
    series = _monthly_demand(spark, source)
    rows = jobs.demand_forecast(spark, source, AS_OF).collect()
    found = {(r.Material, r.Plant, r.Unit, r.ForecastMonth): r.ForecastQty for r in rows}
    assert len(found) == len(rows) == 3 * len(series)
    error = plain_error = 0.0
    for key, months in series.items():
        recent, older = (sum(months.get(m, 0) for m in range(first, first + 12)) / 12 for first in (-12, -24))
        for ahead in range(3):
            forecast = found[*key, dt.date(2025, 7 + ahead, 1)]
            assert forecast == pytest.approx(0.8 * recent + 0.2 * older)
            error += (forecast - months.get(ahead, 0)) ** 2
            plain_error += (recent - months.get(ahead, 0)) ** 2
    assert error <= 1.01 * plain_error


def test_later_lines_do_not_influence_the_forecast(spark):
    source = data_dir("sf0.001")
    items, lines = (read_landed(spark, source, name) for name in ("sales_order_items", "sales_schedule_lines"))
    past = lines.filter(epoch_to_date("RequestedDeliveryDate") < F.lit(AS_OF))
    assert_same_bag(spark_rows(demand_forecast(items, lines, AS_OF)), spark_rows(demand_forecast(items, past, AS_OF)))
    assert demand_forecast(items, lines.limit(0), AS_OF).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_match_sql_in_one_batch_and_when_run_again(spark, folder):
    source, state = data_dir(folder), fresh_stream_state(spark)
    expected = duck_rows(duck_for(source), sqltext.load("live_billing_totals"))[1]
    for _ in range(2):
        found = billing_totals.live_billing_totals(spark, source, **state)
        assert found.columns == ["BillingDay", "SalesOrganization", "TransactionCurrency", "BilledAmount", "BilledItems"]
        assert_same_bag(spark_rows(found), expected, folder)


def test_totals_with_pages_out_of_order_restart_and_replay(spark, scratch):
    source, state, landing = data_dir("sf0.01"), fresh_stream_state(spark), str(scratch / "billing-pages")
    items = read_landed(spark, source, "billing_items")
    # Made-up copies: every item is fetched again later, with another amount.
    again = items.withColumn("page_no", F.col("page_no") + 1_000_000).withColumn("NetAmount", F.lit("1.5"))
    both = items.unionByName(again)
    # Half of the items land first as copies, and their first fetched rows follow.
    early = (F.col("page_row") % 2 == 0) == (F.col("page_no") < 1_000_000)
    both.filter(early).repartition(2).write.parquet(f"{landing}/first")
    billing_totals.live_billing_totals(spark, source, landing, files_per_batch=1, **state)
    both.filter(~early).repartition(2).write.parquet(f"{landing}/second")
    found = billing_totals.live_billing_totals(spark, source, landing, files_per_batch=1, **state)
    expected = duck_rows(duck_for(source), sqltext.load("live_billing_totals"))[1]
    assert_same_bag(spark_rows(found), expected, "four batches")
    writer = billing_totals.TotalsWriter(f"{state['checkpoint']}/state", source)
    done = committed_snapshots(spark, writer.totals)
    assert len(done) == 4
    writer(both, max(done))
    assert committed_snapshots(spark, writer.totals) == done
