"""Demand forecast per material and plant from past sales schedule lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.dates import epoch_to_date
from stockwise.functions.quantities import to_quantity
from stockwise.operators.aggregations import sum_or_zero
from stockwise.plans.demand import ITEM_KEY, not_rejected

SERIES = ["Material", "Plant", "Unit"]


def demand_forecast(items: DataFrame, lines: DataFrame, as_of: dt.date, months: int = 3,
                    older_weight: float = 0.2) -> DataFrame:
    """Expected demand of each series in each of the ``months`` months from ``as_of`` (a month's first day) on.

    The forecast is the monthly mean of the last 12 months, mixed with that of the 12 months
    before, which counts with ``older_weight``: most series have few orders a year, and a second
    year steadies their mean. Months without orders count as 0. Only lines dated before
    ``as_of`` are read, and each series with such a line has a forecast, if only of 0.
    """
    past = lines.select(
        *ITEM_KEY, F.col("OrderQuantityUnit").alias("Unit"), epoch_to_date("RequestedDeliveryDate").alias("day"),
        "ScheduleLineOrderQuantity").filter(F.col("day") < F.lit(as_of))
    placed = not_rejected(items).select(*ITEM_KEY, "Material", F.col("ProductionPlant").alias("Plant"))
    quantity = to_quantity("ScheduleLineOrderQuantity")
    year_ago, two_years_ago = (F.add_months(F.lit(as_of), -12 * years) for years in (1, 2))
    in_last_year = F.col("day") >= year_ago
    in_year_before = (F.col("day") >= two_years_ago) & ~in_last_year
    series = placed.join(past, ITEM_KEY).groupBy(*SERIES).agg(
        sum_or_zero(F.when(in_last_year, quantity)).cast("double").alias("recent"),
        sum_or_zero(F.when(in_year_before, quantity)).cast("double").alias("older"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    return series.withColumn("ahead", ahead).select(
        *SERIES, F.add_months(F.lit(as_of), F.col("ahead")).alias("ForecastMonth"),
        ((F.col("recent") * (1 - older_weight) + F.col("older") * older_weight) / 12).alias("ForecastQty"))
