"""What has been billed: against what each sales order is worth, and per profit centre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.dates import epoch_to_date
from stockwise.functions.quantities import to_quantity, wide
from stockwise.functions.text import is_blank
from stockwise.operators.aggregations import first_per_key, sum_or_zero
from stockwise.plans.demand import not_rejected
from stockwise.plans.products import DESCRIPTION_LANGUAGE


def cancelled_documents(headers: DataFrame) -> DataFrame:
    """Billing documents that were cancelled or that cancel another one."""
    cancelled = F.coalesce(F.col("BillingDocumentIsCancelled"), F.lit(False))
    return headers.filter(cancelled | ~is_blank("CancelledBillingDocument")).select("BillingDocument")


def billed_amounts(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Amount and number of valid billing documents per sales order and currency."""
    first = first_per_key(items, ["BillingDocument", "BillingDocumentItem"], ["page_no", "page_row"],
                          columns=["ReferenceSDDocument", "TransactionCurrency", "NetAmount"])
    counted = first.filter(~is_blank("ReferenceSDDocument")).join(
        cancelled_documents(headers), "BillingDocument", "left_anti")
    return counted.groupBy(F.col("ReferenceSDDocument").alias("SalesOrder"), "TransactionCurrency").agg(
        F.sum(to_quantity("NetAmount")).alias("billed"),
        F.count_distinct("BillingDocument").alias("documents"),
    )


def ordered_amounts(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Amount of the non-rejected items per sales order, in the currency of its header."""
    per_order = not_rejected(items).groupBy("SalesOrder").agg(F.sum(to_quantity("NetAmount")).alias("ordered"))
    currencies = headers.select("SalesOrder", "TransactionCurrency").distinct()
    return per_order.join(currencies, "SalesOrder", "left")


def order_billing_status(orders: DataFrame, order_items: DataFrame, billing_headers: DataFrame,
                         billing_items: DataFrame) -> DataFrame:
    """Ordered, billed and open amount per sales order and currency; overbilled orders are negative.

    An order billed in another currency than its own has a row for each, as amounts are
    never converted.
    """
    both = ordered_amounts(order_items, orders).unionByName(
        billed_amounts(billing_items, billing_headers), allowMissingColumns=True)
    ordered, billed = sum_or_zero(F.col("ordered")), sum_or_zero(F.col("billed"))
    return both.groupBy("SalesOrder", "TransactionCurrency").agg(
        wide(ordered, 3).alias("OrderedAmount"),
        wide(billed, 3).alias("BilledAmount"),
        wide(ordered - billed, 3).alias("OpenAmount"),
        sum_or_zero(F.col("documents")).alias("BillingDocuments"),
    )


def profit_center_billing(billing_items: DataFrame, billing_headers: DataFrame, centers: DataFrame, texts: DataFrame,
                          language: str = DESCRIPTION_LANGUAGE) -> DataFrame:
    """Billed amount and items per profit centre, month and currency, without cancelled documents.

    ``billing_items`` has a ``ProfitCenter``. Re-fetched items count once, as first fetched.
    Amounts are summed before the centres' names and companies are joined; unknown centres keep their rows.
    """
    first = first_per_key(billing_items, ["BillingDocument", "BillingDocumentItem"], ["page_no", "page_row"],
                          columns=["ProfitCenter", "BillingDocumentDate", "TransactionCurrency", "NetAmount"])
    counted = first.join(cancelled_documents(billing_headers), "BillingDocument", "left_anti")
    month = F.trunc(epoch_to_date("BillingDocumentDate"), "month").alias("BillingMonth")
    billed = counted.groupBy("ProfitCenter", month, "TransactionCurrency").agg(
        wide(sum_or_zero(to_quantity("NetAmount")), 3).alias("BilledAmount"), F.count(F.lit(1)).alias("BilledItems"))
    names = texts.filter(F.col("Language") == language).groupBy("ProfitCenter").agg(F.min("ProfitCenterName").alias("ProfitCenterName"))
    owners = first_per_key(centers, ["ProfitCenter"], ["CompanyCode", "Segment"], columns=["CompanyCode", "Segment"])
    return billed.join(names, "ProfitCenter", "left").join(owners, "ProfitCenter", "left").select(
        "ProfitCenter", "BillingMonth", "TransactionCurrency", "ProfitCenterName", "CompanyCode", "Segment", "BilledAmount", "BilledItems")
