"""Day-by-day availability and promise dates against plain loops, and the nightly refresh against the mart."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from support import AS_OF, assert_same_bag, data_dir, spark_rows
from stockwise.plans import jobs, promises

LOCATION = ("Material", "Plant", "StorageLocation")


def _inputs(spark, source):
    lines = jobs._demand_lines(spark, source).collect(), jobs._supply_lines(spark, source).collect()
    return jobs.inventory_balances(spark, source).collect(), *lines


def _from_as_of(day):
    return AS_OF if day is None or day < AS_OF else day


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timeline_matches_a_loop_over_days(spark, folder):
    source = data_dir(folder)
    stock, demand, supply = _inputs(spark, source)
    moves = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for i, (rows, day, quantity) in enumerate([(demand, "ConfirmedDeliveryDate", "OpenQty"),
                                               (supply, "DeliveryDay", "EffectiveQty")]):
        for r in rows:
            moves[tuple(r[c] for c in LOCATION)][_from_as_of(r[day])][i] += r[quantity] or 0
    expected = []
    for r in stock:
        days = moves.get(tuple(r[c] for c in LOCATION), {})
        balance, own = r.ValuateFreeStock or 0, []
        for day in sorted({AS_OF, *[d for d, m in days.items() if any(m)]}):
            out, into = days.get(day, (0, 0))
            balance += into - out
            own.append((day, out, into, balance))
        for i, row in enumerate(own):
            expected.append((*[r[c] for c in LOCATION], r.MaterialBaseUnit, *row, min(o[3] for o in own[i:])))
    found = [tuple(r) for r in jobs.availability_timeline(spark, source, AS_OF).collect()]
    assert_same_bag(found, expected, folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_balance_is_what_the_mart_promises(spark, folder):
    source = data_dir(folder)
    last = jobs.availability_timeline(spark, source, AS_OF).groupBy(*promises.GROUP_KEY).agg(
        F.max_by("Balance", "AvailabilityDate"))
    mart = jobs.availability(spark, source, AS_OF).select(*promises.GROUP_KEY, "ATPWithPO").distinct()
    assert_same_bag(spark_rows(last), spark_rows(mart), folder)


def _promised(lines, supply):
    """The lines of one queue with promise date and covered quantity, served one after the other."""
    lines = sorted(lines, key=lambda r: (r.RequestedDeliveryDate is None, r.RequestedDeliveryDate or AS_OF,
                                         r.SalesOrder, r.SalesOrderItem, r.ScheduleLine))
    earlier = 0
    for r in lines:
        need, reached, promise = earlier + r.OpenQty, 0, None
        for day in sorted(supply):
            reached += supply[day]
            if promise is None and reached >= need:
                promise = day
        yield r, promise, max(0, min(r.OpenQty, sum(supply.values()) - earlier))
        earlier = need


def _expected_promises(stock, demand, supply):
    arrivals, queues = defaultdict(lambda: defaultdict(int)), defaultdict(list)
    for r in stock:
        arrivals[(*[r[c] for c in LOCATION], r.MaterialBaseUnit)][AS_OF] += r.ValuateFreeStock or 0
    for r in supply:
        if r.DeliveryDay is not None:
            arrivals[(*[r[c] for c in LOCATION], r.Unit)][_from_as_of(r.DeliveryDay)] += r.EffectiveQty or 0
    for r in demand:
        if (r.OpenQty or 0) > 0:
            queues[(*[r[c] for c in LOCATION], r.Unit)].append(r)
    return [(r.SalesOrder, r.SalesOrderItem, r.ScheduleLine, *queue, r.RequestedDeliveryDate, r.OpenQty, day, covered)
            for queue, lines in queues.items()
            for r, day, covered in _promised(lines, {} if None in queue else arrivals.get(queue, {}))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_promise_dates_match_serving_lines_one_by_one(spark, folder):
    source = data_dir(folder)
    expected = _expected_promises(*_inputs(spark, source))
    assert any(row[-2] is not None and row[-2] > AS_OF for row in expected)
    found = [tuple(r) for r in jobs.order_promise_dates(spark, source, AS_OF).collect()]
    assert_same_bag(found, expected, folder)


def test_promise_dates_with_negative_stock_and_returns(spark):
    # Made-up queue: 5 short at first, 9 come, 4 go back, 6 come.
    where = "'M' AS Material, 'P' AS Plant, 'L' AS StorageLocation"
    stock = spark.sql(f"SELECT {where}, 'PC' AS MaterialBaseUnit, CAST(-5 AS DECIMAL(38,0)) AS ValuateFreeStock")
    supply = spark.sql(f"""SELECT {where}, 'PC' AS Unit, DATE'2025-07-01' + d AS DeliveryDay,
        CAST(q AS DECIMAL(18,3)) AS EffectiveQty FROM VALUES (1, 9), (2, -4), (3, 6) AS t(d, q)""")
    lines = spark.sql(f"""SELECT {where}, 'PC' AS Unit, o AS SalesOrder, '10' AS SalesOrderItem, '1' AS ScheduleLine,
        CAST(NULL AS DATE) AS RequestedDeliveryDate, CAST(3 AS DECIMAL(38,3)) AS OpenQty
        FROM VALUES ('1'), ('2'), ('3') AS t(o)""")
    expected = _expected_promises(stock.collect(), lines.collect(), supply.collect())
    found = [tuple(r) for r in promises.order_promise_dates(lines, stock, supply, AS_OF).collect()]
    assert [str(r[-2])[-2:] for r in sorted(expected)] == ["02", "04", "ne"]
    assert_same_bag(found, expected)
