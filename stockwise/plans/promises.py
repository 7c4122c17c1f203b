"""When stock and expected purchases can serve demand: day by day per location, and per order line.

Both reports meet demand and supply at day level. Movements are summed per location and
day before they are put in order, so a running total covers one row a calendar day,
however many order lines a location has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.quantities import wide, zero_if_null
from stockwise.operators.aggregations import sum_or_zero
from stockwise.plans.availability import GROUP_KEY, LOCATION_KEY

LINE_KEY = ["SalesOrder", "SalesOrderItem", "ScheduleLine"]
# Order lines that wait for the same stock.
QUEUE = LOCATION_KEY + ["Unit"]
QUEUE_DAY = [*QUEUE, "RequestedDeliveryDate"]


def _not_before(day: str, as_of: dt.date) -> Column:
    """The day, but ``as_of`` for earlier and missing ones."""
    return F.greatest(F.col(day), F.lit(as_of))


def _so_far(window) -> object:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def availability_timeline(inventory: DataFrame, demand_lines: DataFrame, supply_lines: DataFrame,
                          as_of: dt.date) -> DataFrame:
    """Balance and promisable quantity of each stock row on ``as_of`` and each later day that changes it.

    What can be promised on a day is the lowest balance from then on. Units aren't
    converted: each unit's row meets all demand and supply of its location.
    """
    nothing = F.lit(0).cast("decimal(38,3)")
    moves = demand_lines.select(
        *LOCATION_KEY, _not_before("ConfirmedDeliveryDate", as_of).alias("AvailabilityDate"),
        F.col("OpenQty").alias("DemandQty"), nothing.alias("SupplyQty"),
    ).unionByName(supply_lines.select(
        *LOCATION_KEY, _not_before("DeliveryDay", as_of).alias("AvailabilityDate"),
        nothing.alias("DemandQty"), wide("EffectiveQty", 3).alias("SupplyQty"),
    ))
    daily = moves.groupBy(*LOCATION_KEY, "AvailabilityDate").agg(
        wide(sum_or_zero(F.col("DemandQty")), 3).alias("DemandQty"),
        wide(sum_or_zero(F.col("SupplyQty")), 3).alias("SupplyQty"),
    ).filter("DemandQty != 0 OR SupplyQty != 0").withColumn("opening", F.col("AvailabilityDate") == F.lit(as_of))
    # Each stock row looks for its first day and its later ones apart, as only the first must exist.
    stock = inventory.select(*GROUP_KEY, zero_if_null("ValuateFreeStock").alias("free"),
                             F.explode(F.array(F.lit(True), F.lit(False))).alias("opening"))
    days = stock.join(daily, [*LOCATION_KEY, "opening"], "left").filter("opening OR AvailabilityDate IS NOT NULL")
    forward = Window.partitionBy(*GROUP_KEY).orderBy("AvailabilityDate")
    backward = Window.partitionBy(*GROUP_KEY).orderBy(F.col("AvailabilityDate").desc())
    return days.select(
        *GROUP_KEY, "free", _not_before("AvailabilityDate", as_of).alias("AvailabilityDate"),
        zero_if_null("DemandQty").alias("DemandQty"), zero_if_null("SupplyQty").alias("SupplyQty"),
    ).withColumn(
        "Balance", F.col("free") + F.sum(F.col("SupplyQty") - F.col("DemandQty")).over(_so_far(forward)),
    ).withColumn("PromisableQty", F.min("Balance").over(_so_far(backward))).select(
        *GROUP_KEY, "AvailabilityDate",
        *[wide(c, 3).alias(c) for c in ("DemandQty", "SupplyQty", "Balance", "PromisableQty")],
    )


def _requested_days(open_lines: DataFrame) -> DataFrame:
    """Per queue and requested day, the open quantity of all ``earlier`` days and that ``upto`` its end."""
    by_day = Window.partitionBy(*QUEUE).orderBy(F.col("RequestedDeliveryDate").asc_nulls_last())
    totals = open_lines.groupBy(*QUEUE_DAY).agg(F.sum("OpenQty").alias("total"))
    days = totals.withColumn("upto", wide(F.sum("total").over(_so_far(by_day)), 3))
    return days.select(*QUEUE_DAY, wide(F.col("upto") - F.col("total"), 3).alias("earlier"), "upto")


def _supply_levels(inventory: DataFrame, supply_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Days on which a queue's supply rises above all it ``reached`` before, with its total ``supply``."""
    arrivals = inventory.select(
        *LOCATION_KEY, F.col("MaterialBaseUnit").alias("Unit"), F.lit(as_of).alias("day"),
        wide("ValuateFreeStock", 3).alias("quantity"),
    ).unionByName(supply_lines.filter("DeliveryDay IS NOT NULL").select(
        *QUEUE, _not_before("DeliveryDay", as_of).alias("day"), wide("EffectiveQty", 3).alias("quantity")))
    daily = arrivals.dropna(subset=QUEUE).groupBy(*QUEUE, "day").agg(
        wide(sum_or_zero(F.col("quantity")), 3).alias("quantity"))
    queue = Window.partitionBy(*QUEUE)
    by_day = queue.orderBy("day")
    return (
        daily.withColumn("reached", wide(F.sum("quantity").over(_so_far(by_day)), 3))
        .withColumn("supply", wide(F.sum("quantity").over(queue), 3))
        .withColumn("before", F.max("reached").over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
        .filter(F.col("reached") > F.greatest(F.lit(0), "before"))
        .select(*QUEUE, "day", "reached", "supply")
    )


def _nearest_above(value: str, *keys: str) -> Column:
    """``value`` of the row with the smallest ``level`` at or above this row's, of those that have one."""
    return F.last(value, ignorenulls=True).over(Window.partitionBy(*keys).orderBy(F.col("level").desc()))


def order_promise_dates(open_lines: DataFrame, inventory: DataFrame, supply_lines: DataFrame,
                        as_of: dt.date) -> DataFrame:
    """The first day on which each open order line can be served, earlier requests first.

    ``open_lines`` are demand lines with an open quantity above zero. They are read twice,
    so pass stored ones. Lines without any supply have no date and are covered by nothing.

    A line needs its own quantity and that of all lines before it, and is served on the first
    day whose supply reaches that level. Needs and supply are put in one order by level, first
    for whole requested days and then for the lines of each day. So no line meets more than one
    supply day, and many tasks share a long queue.
    """
    requested = _requested_days(open_lines)
    levels = _supply_levels(inventory, supply_lines, as_of)
    merged = requested.select(
        *QUEUE, F.struct("RequestedDeliveryDate", "earlier").alias("request"), F.col("upto").alias("level"),
    ).unionByName(levels.select(*QUEUE, "day", "supply", F.col("reached").alias("level")), allowMissingColumns=True)
    merged = merged.select(
        *QUEUE, "level", "day", F.col("request").isNotNull().alias("is_request"),
        _nearest_above("request", *QUEUE).alias("request"), _nearest_above("day", *QUEUE).alias("day_after"),
        F.max("supply").over(Window.partitionBy(*QUEUE)).alias("supply"),
    ).select("*", "request.*")
    days = merged.filter("is_request").select(
        *[F.col(c).alias(f"_{c}") for c in QUEUE_DAY], "earlier", "day_after", "supply")
    arrivals = merged.filter("NOT is_request AND request IS NOT NULL").select(*QUEUE_DAY, "level", "day")

    within = Window.partitionBy(*QUEUE_DAY).orderBy(*LINE_KEY)
    lines = open_lines.withColumn("within", F.sum("OpenQty").over(_so_far(within))).join(
        days, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in QUEUE_DAY], "inner")
    lines = lines.select(*LINE_KEY, *QUEUE_DAY, "OpenQty", "supply", "day_after",
                         wide(F.col("earlier") + F.col("within"), 3).alias("level"))
    served = lines.unionByName(arrivals, allowMissingColumns=True).withColumn(
        "PromiseDate", F.coalesce(_nearest_above("day", *QUEUE_DAY), "day_after"))
    left_over = zero_if_null(F.col("supply") - (F.col("level") - F.col("OpenQty")))
    return served.filter("OpenQty IS NOT NULL").select(
        *LINE_KEY, *QUEUE_DAY, "OpenQty", "PromiseDate",
        wide(F.greatest(F.lit(0), F.least(F.col("OpenQty"), left_over)), 3).alias("CoveredQty"),
    )
