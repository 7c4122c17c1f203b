"""Transfers that cover overpromised locations with free stock of the same material elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.quantities import wide, zero_if_null
from stockwise.plans.availability import LOCATION_KEY

GROUP = ["Material", "MaterialBaseUnit"]
PLACE = ["Plant", "StorageLocation"]


def stock_transfer_proposals(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per giving and taking location with the quantity to move.

    Within a material and unit, givers and takers each form a line, the greatest quantity
    first, and lay their quantities end to end. Where the ends of both lines are put in one
    order, the stretch before each end belongs to one giver and one taker. So
    nothing is paired that doesn't trade.
    """
    balance = zero_if_null("ValuateFreeStock") - zero_if_null("OpenConfdDelivQtyInOrdQtyUnit")
    open_sales = sales.select(*LOCATION_KEY, "OpenConfdDelivQtyInOrdQtyUnit")
    rows = inventory.join(open_sales, LOCATION_KEY, "left").select(*GROUP, *PLACE, wide(balance, 3).alias("balance"))
    rows = rows.filter(F.col("balance") != 0).withColumn("gives", F.col("balance") > 0)
    line = Window.partitionBy(*GROUP, "gives").orderBy(F.desc(F.abs("balance")), *PLACE)
    end = F.sum(F.abs("balance")).over(line.rowsBetween(Window.unboundedPreceding, 0))
    place = F.struct(*PLACE)
    ends = rows.select(*GROUP, end.alias("end"), F.when(F.col("gives"), place).alias("giver"), F.when(~F.col("gives"), place).alias("taker"))
    order = Window.partitionBy(*GROUP).orderBy("end")
    ahead = order.rowsBetween(0, Window.unboundedFollowing)
    stretches = ends.select(
        *GROUP, (F.col("end") - F.coalesce(F.lag("end").over(order), F.lit(0))).alias("moved"),
        F.first("giver", ignorenulls=True).over(ahead).alias("giver"), F.first("taker", ignorenulls=True).over(ahead).alias("taker"),
    )
    trades = stretches.filter((F.col("moved") > 0) & F.col("giver").isNotNull() & F.col("taker").isNotNull())
    return trades.select(*GROUP, *[F.col(f"giver.{c}").alias(f"From{c}") for c in PLACE], *[F.col(f"taker.{c}").alias(f"To{c}") for c in PLACE],
                         wide("moved", 3).alias("TransferQty"))
