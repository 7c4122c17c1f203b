"""Jobs over a folder of landed extracts: each reads what it needs and returns a DataFrame.

Every job takes ``(spark, source_dir, ...)``; parameters such as ``as_of`` default
to the run date and are taken once per run, so every part of a run sees the same
date. Jobs that store a model write it below the table root (see
:mod:`stockwise.session`) and return the stored table read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.dates import calendar_columns, epoch_millis, epoch_to_date, fiscal_year as fiscal_year_of
from stockwise.functions.text import scrub
from stockwise.operators.aggregations import first_per_key, key_counts
from stockwise.operators import ordering
from stockwise.operators.filters import blank_rows, org_range_filter as org_range
from stockwise.operators.ordering import with_position
from stockwise.plans import availability as avail
from stockwise.plans import billing, demand, forecast, inventory, products as prod, promises, supply, transfers
from stockwise.schemas import BILLING_ITEM_COLUMNS, HIERARCHY_COLUMNS, PRODUCT_COLUMNS, STOCK_COLUMNS
from stockwise.session import checkpoint_root, resolve_as_of, run_concurrently, table_root
from stockwise.sinks.tables import replace_table
from stockwise.sources import calendar
from stockwise.sources.landed import read_landed, without_metadata


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_landed(spark, source_dir, name)


def _stored(spark: SparkSession, name: str, target_dir: str | None) -> str:
    return f"{(target_dir or table_root(spark)).rstrip('/')}/{name}"


# ---------------------------------------------------------------- inventory


def stock_type_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock-type buckets per location and unit, blank locations included, before reallocation."""
    return inventory.stock_type_pivot(_read(spark, source_dir, "stock_lines"))


def unassigned_inbound_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inbound stock without a storage location, per material and plant."""
    return inventory.unassigned_inbound_total(stock_type_pivot(spark, source_dir))


def target_location_pick(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location that receives unassigned inbound stock, per material and plant."""
    return inventory.target_location_pick(stock_type_pivot(spark, source_dir))


def inbound_reallocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inbound stock before and after the unassigned credit, per named location and unit."""
    return inventory.inbound_reallocation(stock_type_pivot(spark, source_dir))


def inventory_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock buckets and on-hand total per named location and unit."""
    return inventory.inventory_balances(_read(spark, source_dir, "stock_lines"))


def quantity_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock quantities as whole and three-place decimals; malformed text fails the job."""
    return inventory.quantity_casts(_read(spark, source_dir, "stock_lines"))


def blank_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock rows whose storage location is blank."""
    stock = without_metadata(_read(spark, source_dir, "stock_lines"))
    return blank_rows(stock, "StorageLocation").select(*STOCK_COLUMNS)


# ---------------------------------------------------------------- demand


def schedule_line_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity sums per sales order item over its schedule lines."""
    return demand.schedule_line_rollup(_read(spark, source_dir, "sales_schedule_lines"))


def item_schedule_left_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales item with its schedule-line totals."""
    return demand.item_schedule_left_join(_read(spark, source_dir, "sales_order_items"),
                                          _read(spark, source_dir, "sales_schedule_lines"))


def sales_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales demand of non-rejected items per location."""
    return demand.sales_demand(_read(spark, source_dir, "sales_order_items"),
                               _read(spark, source_dir, "sales_schedule_lines"))


def item_header_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales items of headers in the extracted organisation range."""
    return demand.item_header_join(_read(spark, source_dir, "sales_order_items"),
                                   _read(spark, source_dir, "sales_orders"))


def future_demand(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Requested quantity due from ``as_of`` on, per location."""
    return demand.future_demand(_read(spark, source_dir, "sales_order_items"),
                                _read(spark, source_dir, "sales_orders"), resolve_as_of(spark, as_of))


def demand_forecast(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Expected demand per material, plant and unit in the month of ``as_of`` and the two after it."""
    return forecast.demand_forecast(_read(spark, source_dir, "sales_order_items"),
                                    _read(spark, source_dir, "sales_schedule_lines"),
                                    resolve_as_of(spark, as_of).replace(day=1))


def org_range_filter(spark: SparkSession, source_dir: str, low: str = "7500", high: str = "7600") -> DataFrame:
    """Sales headers whose organisation lies in ``[low, high)`` as text."""
    return org_range(_read(spark, source_dir, "sales_orders"), low, high)


# ---------------------------------------------------------------- supply


def dated_fallback_sum(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Committed-else-ordered quantity per purchase item, in total and from ``as_of`` on."""
    return supply.dated_fallback_sum(_read(spark, source_dir, "purchase_schedule_lines"),
                                     resolve_as_of(spark, as_of))


def null_safe_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plain and zero-filled committed sums per purchase item."""
    return supply.null_safe_totals(_read(spark, source_dir, "purchase_schedule_lines"))


def purchase_schedule_inner_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase items paired with each of their schedule lines."""
    return supply.purchase_schedule_inner_join(_read(spark, source_dir, "purchase_order_items"),
                                               _read(spark, source_dir, "purchase_schedule_lines"))


def open_purchase_supply(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Open purchase supply per location."""
    return supply.open_purchase_supply(_read(spark, source_dir, "purchase_order_items"),
                                       _read(spark, source_dir, "purchase_schedule_lines"),
                                       resolve_as_of(spark, as_of))


def purchase_delivery_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Announced, arrived and outstanding quantity of each open purchase item, and its next delivery."""
    return supply.purchase_delivery_tracking(_read(spark, source_dir, "purchase_order_items"),
                                             _read(spark, source_dir, "inbound_delivery_items"))


def as_of_filter(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Purchase schedule lines due on or after ``as_of``."""
    return supply.as_of_filter(_read(spark, source_dir, "purchase_schedule_lines"), resolve_as_of(spark, as_of))


# ---------------------------------------------------------------- billing


def order_billing_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each sales order is worth against what has been billed for it."""
    return billing.order_billing_status(*[_read(spark, source_dir, name) for name in (
        "sales_orders", "sales_order_items", "billing_headers", "billing_items")])


# ---------------------------------------------------------------- products


def first_row_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One sales-delivery row per product."""
    return prod.first_sales_delivery(_read(spark, source_dir, "product_sales_delivery"))


def hierarchy_prefix_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales-delivery rows with the level-2 name of their hierarchy prefix."""
    return prod.hierarchy_prefix_join(_read(spark, source_dir, "product_sales_delivery"),
                                      _read(spark, source_dir, "hierarchy_map"))


def code_flag_filter(spark: SparkSession, source_dir: str, language: str = prod.DESCRIPTION_LANGUAGE) -> DataFrame:
    """Product descriptions in one language."""
    return prod.descriptions_in(_read(spark, source_dir, "product_descriptions"), language)


def attribute_lookup_join(spark: SparkSession, source_dir: str, null_safe: bool = False) -> DataFrame:
    """Sales items with the type, group and base unit of their product."""
    return prod.attribute_lookup_join(_read(spark, source_dir, "sales_order_items"),
                                      _read(spark, source_dir, "products"), null_safe)


def _product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return prod.product_dimension(
        _read(spark, source_dir, "products"), _read(spark, source_dir, "product_descriptions"),
        _read(spark, source_dir, "product_sales_delivery"), _read(spark, source_dir, "hierarchy_map"),
    )


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per product with description, group, type, hierarchy and level-2 name."""
    return _product_dimension(spark, source_dir)


def product_master(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Store the product table unchanged as the product master model."""
    master = prod.product_master(_read(spark, source_dir, "products"))
    return replace_table(master, _stored(spark, "INT_ProductMaster", target_dir))


def hierarchy_map_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Store the level-2 hierarchy mapping, sorted by code."""
    mapping = prod.level2_map(_read(spark, source_dir, "hierarchy_map"))
    stored = replace_table(mapping, _stored(spark, "MAP_ProductHierarchy", target_dir))
    return stored.orderBy(F.col("ProductHierarchyLevel2Code").asc_nulls_last(),
                          F.col("ProductHierarchyLevel2Name").asc_nulls_last())


def hierarchy_coverage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hierarchy prefixes in use with their level-2 name, NULL when unmapped."""
    return prod.hierarchy_coverage_audit(_read(spark, source_dir, "products"),
                                         _read(spark, source_dir, "product_sales_delivery"),
                                         _read(spark, source_dir, "hierarchy_map"))


# ---------------------------------------------------------------- availability


def mart_inputs(read: Callable[[str], DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """The models that the mart joins, over tables that ``read`` gives for the name of an extract."""
    items = read("sales_order_items")
    return {
        "inventory": inventory.inventory_balances(read("stock_lines")),
        "sales": demand.sales_demand(items, read("sales_schedule_lines")),
        "future": demand.future_demand(items, read("sales_orders"), as_of),
        "purchase": supply.open_purchase_supply(read("purchase_order_items"), read("purchase_schedule_lines"), as_of),
        "products": prod.product_dimension(read("products"), read("product_descriptions"),
                                           read("product_sales_delivery"), read("hierarchy_map")),
    }


def _summaries(spark: SparkSession, source_dir: str, as_of: dt.date) -> dict[str, DataFrame]:
    return mart_inputs(partial(_read, spark, source_dir), as_of)


# Models that are stored on the way to the mart.
MODEL_TABLES = {"inventory": "INT_Inventory", "sales": "INT_Sales", "purchase": "INT_PurchaseOrders",
                "products": "INT_Products"}


def store_mart(spark: SparkSession, parts: dict[str, DataFrame], target_dir: str | None = None) -> DataFrame:
    """Store the models that the mart joins, then the mart computed from them; returns the stored mart."""
    written = run_concurrently([
        partial(replace_table, parts[key], _stored(spark, name, target_dir)) for key, name in MODEL_TABLES.items()
    ])
    stored = dict(zip(MODEL_TABLES, written))
    mart = avail.availability_mart(stored["inventory"], stored["sales"], parts["future"],
                                   stored["purchase"], stored["products"])
    return replace_table(mart, _stored(spark, "MART_Availability", target_dir))


def availability_mart(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                      target_dir: str | None = None) -> DataFrame:
    """Build and store the intermediates and the availability mart; return the stored mart.

    Storing the intermediates cuts the lineage: the mart is computed from the
    written tables, so a lost executor re-reads them instead of re-running the
    whole plan.
    """
    return store_mart(spark, _summaries(spark, source_dir, resolve_as_of(spark, as_of)), target_dir)


def availability(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The availability mart as one lazy plan, without storing anything."""
    day = resolve_as_of(spark, as_of)
    p = _summaries(spark, source_dir, day)
    return avail.availability_mart(p["inventory"], p["sales"], p["future"], p["purchase"], p["products"])


def material_availability(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                          materials: Sequence[str] = ()) -> DataFrame:
    """Mart rows of the listed materials."""
    return avail.material_availability(availability(spark, source_dir, as_of), materials)


def negative_atp_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations whose open confirmed sales exceed their free stock."""
    return avail.negative_atp_locations(inventory_balances(spark, source_dir), sales_demand(spark, source_dir))


def stock_transfer_proposals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers that cover overpromised locations with free stock of the same material elsewhere."""
    return transfers.stock_transfer_proposals(inventory_balances(spark, source_dir), sales_demand(spark, source_dir))


def demand_without_stock(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Demand and supply keys that the mart drops for lack of a stock row."""
    day = resolve_as_of(spark, as_of)
    return avail.demand_without_stock(inventory_balances(spark, source_dir), sales_demand(spark, source_dir),
                                      open_purchase_supply(spark, source_dir, day))


def location_star_join(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Stock rows with demand, future demand and supply summaries, unmatched left NULL."""
    day = resolve_as_of(spark, as_of)
    return avail.location_star_join(inventory_balances(spark, source_dir), sales_demand(spark, source_dir),
                                    future_demand(spark, source_dir, day),
                                    open_purchase_supply(spark, source_dir, day))


def availability_timeline(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """What each stock location will hold day by day, and how much of it can still be promised."""
    return promises.availability_timeline(
        inventory_balances(spark, source_dir), _demand_lines(spark, source_dir), _supply_lines(spark, source_dir),
        resolve_as_of(spark, as_of))


def order_promise_dates(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The first day on which stock and purchases can serve each open sales schedule line."""
    checkpoint_root(spark)
    open_lines = _demand_lines(spark, source_dir).filter("OpenQty > 0").drop("ConfirmedDeliveryDate").checkpoint()
    return promises.order_promise_dates(open_lines, inventory_balances(spark, source_dir),
                                        _supply_lines(spark, source_dir), resolve_as_of(spark, as_of))


def _demand_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.open_demand_lines(_read(spark, source_dir, "sales_order_items"),
                                    _read(spark, source_dir, "sales_schedule_lines"))


def _supply_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return supply.open_supply_lines(_read(spark, source_dir, "purchase_order_items"),
                                    _read(spark, source_dir, "purchase_schedule_lines"))


def mart_join_key_check(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Rows and distinct join keys of every summary joined into the mart.

    Each summary is checkpointed, so it is computed once for its own counts and the mart's.
    """
    day = resolve_as_of(spark, as_of)
    checkpoint_root(spark)
    parts = _summaries(spark, source_dir, day)
    p = dict(zip(parts, run_concurrently([df.checkpoint for df in parts.values()]), strict=True))
    mart = avail.availability_mart(p["inventory"], p["sales"], p["future"], p["purchase"], p["products"])
    return avail.mart_join_key_check(p["inventory"], p["sales"], p["future"], p["purchase"], p["products"], mart)


# ---------------------------------------------------------------- rows, keys and order


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales order headers with exact repeated rows removed."""
    return _read(spark, source_dir, "sales_orders").distinct()


def dedupe_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """First fetched billing item per (document, item)."""
    items = _read(spark, source_dir, "billing_items")
    first = first_per_key(items, ["BillingDocument", "BillingDocumentItem"], ["page_no", "page_row"],
                          columns=[*BILLING_ITEM_COLUMNS])
    return first.select(*BILLING_ITEM_COLUMNS)


# Landed tables whose key uniqueness is checked, with their keys.
CHECKED_KEYS = (
    ("products", ("Product",)),
    ("sales_orders", ("SalesOrder",)),
    ("sales_order_items", ("SalesOrder", "SalesOrderItem")),
    ("billing_items", ("BillingDocument", "BillingDocumentItem")),
    ("stock_lines", ("Material", "Plant", "StorageLocation", "Batch", "Supplier", "Customer",
                     "WBSElementInternalID", "SDDocument", "SDDocumentItem", "InventorySpecialStockType",
                     "InventoryStockType")),
)


def key_uniqueness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows against distinct keys per landed table, to catch repeats that multiply joins."""
    out = None
    for name, keys in CHECKED_KEYS:
        counts = key_counts(_read(spark, source_dir, name), list(keys)).select(
            F.lit(name).alias("table_name"), "row_count", "distinct_keys",
            (F.col("distinct_keys") == F.col("row_count")).alias("is_unique"),
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def sort_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hierarchy sheet sorted by level-4 code (NULLs last), with each row's position."""
    sheet = _read(spark, source_dir, "hierarchy_map")
    order = [F.col("PH4Number").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in HIERARCHY_COLUMNS]]
    return with_position(sheet, order)


def top_n_after_cursor(spark: SparkSession, source_dir: str, cursor: str = "", n: int = 5000) -> DataFrame:
    """The next ``n`` products after ``cursor`` in key order: one page of a keyset scan."""
    rows = _read(spark, source_dir, "products").select("Product", "ProductType", "LastChangeDateTime")
    return ordering.top_n_after_cursor(rows, ["Product"], [cursor], n)


def head_sample(spark: SparkSession, source_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` products in key order; none, with the full schema, for ``n = 0``."""
    rows = _read(spark, source_dir, "products").select(*PRODUCT_COLUMNS)
    return ordering.first_n(rows, [F.col("Product")], n)


# ---------------------------------------------------------------- dates and text


def calendar_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar attributes of each requested delivery day of the sales headers."""
    headers = _read(spark, source_dir, "sales_orders")
    days = headers.select(epoch_to_date(F.col("RequestedDeliveryDate")).alias("day_date"), "SalesOrder")
    per_day = days.filter(F.col("day_date").isNotNull()).groupBy("day_date").agg(
        F.count_distinct("SalesOrder").alias("orders"))
    attrs = calendar_columns(F.col("day_date"))
    return per_day.select("day_date", *[c.alias(n) for n, c in attrs.items()], "orders")


def date_dimension(spark: SparkSession, source_dir: str, start_month: int = 4) -> DataFrame:
    """The calendar over whole years, from the first to the last year of any sales order date.

    One aggregate finds the span (a single row reaches the driver); the days are then
    generated across the cluster.
    """
    headers = _read(spark, source_dir, "sales_orders")
    days = headers.select(F.explode(F.array(epoch_to_date(F.col("CreationDate")),
                                            epoch_to_date(F.col("RequestedDeliveryDate")))).alias("d"))
    span = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if span["lo"] is None:
        return calendar.date_dimension(spark, dt.date(1970, 1, 1), dt.date(1969, 12, 31), start_month)
    return calendar.date_dimension(spark, dt.date(span["lo"].year, 1, 1), dt.date(span["hi"].year, 12, 31),
                                   start_month)


def fiscal_year(spark: SparkSession, source_dir: str, start_month: int = 4) -> DataFrame:
    """Fiscal year (April to March) of each sales order's creation day."""
    headers = _read(spark, source_dir, "sales_orders").select("SalesOrder", "CreationDate").distinct()
    day = epoch_to_date(F.col("CreationDate"))
    return headers.select("SalesOrder", day.alias("CreationDay"),
                          fiscal_year_of(day, start_month).alias("fiscal_year"))


def scrub_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales items ready for bulk loading: no NULLs, no line breaks."""
    items = without_metadata(_read(spark, source_dir, "sales_order_items"))
    return items.select(*[scrub(F.col(c)).alias(c) for c in items.columns])


def product_incremental_extract(spark: SparkSession, source_dir: str, last_run: dt.datetime | str | None = None,
                                columns: Sequence[str] = PRODUCT_COLUMNS) -> DataFrame:
    """Products changed strictly after ``last_run`` (zone-less), with the chosen columns."""
    if last_run is None:
        raise ValueError("last_run is required")
    if isinstance(last_run, str):
        last_run = dt.datetime.fromisoformat(last_run)
    products = _read(spark, source_dir, "products")
    cols = ordering.with_key(columns, "Product")
    last_ms = int((last_run - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    changed = products.filter(F.coalesce(epoch_millis(F.col("LastChangeDateTime")) > F.lit(last_ms), F.lit(False)))
    return changed.select(*cols)
