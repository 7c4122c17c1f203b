"""Staging loads: landed extracts become clean, typed staging tables.

Each extract is read with its declared schema, flattened, stripped of protocol
columns, deduplicated and date-decoded, then written as its staging table in one
overwrite. The load runs as one Spark job per table on the executors; only the
profile row of the date decision and the report counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import cleaning, profiling
from stockwise.operators.aggregations import first_per_key
from stockwise.operators.filters import org_range_filter
from stockwise.operators.ordering import union_batches
from stockwise.plans.products import DESCRIPTION_LANGUAGE
from stockwise.schemas import BILLING_ITEM_COLUMNS, STOCK_COLUMNS
from stockwise.session import checkpoint_root, run_concurrently, table_root
from stockwise.sinks.tables import replace_table
from stockwise.sources.landed import read_landed, without_metadata

# Bookkeeping columns of the landing process, never staged.
LANDING_COLUMNS = ("page_no", "page_row", "landed_at")


@dataclass(frozen=True)
class StagingSpec:
    """How one landed extract becomes one staging table."""

    extract: str
    table: str
    org_scoped: bool = False
    first_fetched_key: tuple[str, ...] = ()


STAGING_SPECS = (
    StagingSpec("stock_lines", "STG_MaterialStock"),
    StagingSpec("sales_orders", "STG_SalesOrder", org_scoped=True),
    StagingSpec("sales_order_items", "STG_SalesOrderItem"),
    StagingSpec("sales_schedule_lines", "STG_SalesOrderScheduleLine"),
    StagingSpec("purchase_order_items", "STG_PurchaseOrder"),
    StagingSpec("purchase_schedule_lines", "STG_PurchaseOrderScheduleLine"),
    StagingSpec("billing_items", "STG_BillingItem", first_fetched_key=("BillingDocument", "BillingDocumentItem")),
    StagingSpec("products", "STG_Product"),
    StagingSpec("product_descriptions", "STG_ProductDescription"),
    StagingSpec("product_sales_delivery", "STG_ProductSalesDelivery"),
)

# Plants whose stock the plant stock table is loaded for by default.
DEFAULT_PLANTS = ("1010", "1020", "1030", "1100", "1200", "2010", "2020", "210A", "3000", "3100", "4000", "4010",
                  "5000")


def staged_rows(landed: DataFrame, spec: StagingSpec) -> DataFrame:
    """The rows one extract stages, as text: scoped, flattened, without protocol columns, deduplicated."""
    rows = org_range_filter(landed) if spec.org_scoped else landed
    if spec.first_fetched_key:
        keep = [c for c in rows.columns if c not in ("page_no", "page_row")]
        rows = first_per_key(rows, list(spec.first_fetched_key), ["page_no", "page_row"], columns=keep)
    flat = cleaning.drop_protocol_columns(cleaning.flatten_nested(rows))
    flat = cleaning.drop_listed_columns(flat, LANDING_COLUMNS)
    return flat if spec.first_fetched_key else flat.distinct()


def stage_frame(landed: DataFrame, spec: StagingSpec) -> tuple[DataFrame, list[str]]:
    """The staged rows of one extract and the columns decoded as dates.

    The deduplicated rows are checkpointed, and the date columns are found while that is written.
    """
    checkpoint_root(landed.sparkSession)
    return cleaning.checkpoint_and_decode(staged_rows(landed, spec))


def staging_full_load(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                      specs: Sequence[StagingSpec] = STAGING_SPECS) -> DataFrame:
    """Replace every staging table from the landed extracts; one report row per table."""
    root = (target_dir or table_root(spark)).rstrip("/")

    def load(spec: StagingSpec) -> tuple[str, int, int, int]:
        staged, dates = stage_frame(read_landed(spark, source_dir, spec.extract), spec)
        stored = replace_table(staged, f"{root}/{spec.table}")
        return spec.table, stored.count(), len(stored.columns), len(dates)

    report = run_concurrently([partial(load, spec) for spec in specs])
    schema = "staging_table string, rows_written bigint, columns_written int, date_columns int"
    return spark.createDataFrame(report, schema)


def plant_stock_load(spark: SparkSession, source_dir: str, plants: Sequence[str] = DEFAULT_PLANTS,
                     target_dir: str | None = None) -> DataFrame:
    """Load distinct stock records of the listed plants into the plant stock staging table.

    The plant list is pushed into the Parquet scan. The table is written in order of
    plant, so later reads of some plants skip the others; the result does not depend on
    how the plants are split across reads.
    """
    stock = read_landed(spark, source_dir, "stock_lines")
    picked = stock.filter(F.col("Plant").isin(sorted(set(plants)))).select(*STOCK_COLUMNS).distinct()
    root = (target_dir or table_root(spark)).rstrip("/")
    return replace_table(picked, f"{root}/STG_MaterialStockPlant", sort_by=("Plant",))


# ---------------------------------------------------------------- cleaning steps as jobs


def flatten_nested(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales order headers with nested objects flattened to dotted columns."""
    return cleaning.flatten_nested(read_landed(spark, source_dir, "sales_orders"))


def drop_protocol_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flattened sales order headers without protocol columns."""
    return cleaning.drop_protocol_columns(flatten_nested(spark, source_dir))


# Columns dropped from the flattened product extract by default.
PRODUCT_DENY_LIST = ("__metadata.id", "__metadata.uri", "__metadata.type")


def drop_listed_columns(spark: SparkSession, source_dir: str, names: Sequence[str] = PRODUCT_DENY_LIST) -> DataFrame:
    """Flattened products without the listed columns; absent names are ignored."""
    return cleaning.drop_listed_columns(cleaning.flatten_nested(read_landed(spark, source_dir, "products")), names)


def drop_empty_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with '' as NULL and all-NULL columns removed."""
    return cleaning.drop_empty_columns(without_metadata(read_landed(spark, source_dir, "products")))


def infer_types_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """SQL types of the sales item columns by name, with over-long value counts."""
    return profiling.infer_types_by_name(without_metadata(read_landed(spark, source_dir, "sales_order_items")))


def infer_types_by_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """SQL types of the product description columns by longest value."""
    return profiling.infer_types_by_length(without_metadata(read_landed(spark, source_dir, "product_descriptions")))


def prepare_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standard cleanup of the sales order headers."""
    staged, _ = cleaning.prepare_staging(read_landed(spark, source_dir, "sales_orders"))
    return staged


def decode_epoch_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with their epoch-text columns decoded."""
    decoded, _ = cleaning.decode_epoch_dates(without_metadata(read_landed(spark, source_dir, "products")))
    return decoded


_BILLING_KEY = ("page_no", "page_row", "BillingDocument", "BillingDocumentItem")


def parse_suffix_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing items with their ``*Date`` columns parsed."""
    parsed = cleaning.parse_suffix_dates(read_landed(spark, source_dir, "billing_items"))
    dated = [c for c in BILLING_ITEM_COLUMNS if c.endswith("Date")]
    return parsed.select(*_BILLING_KEY, *dated)


def parse_time_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing items with a duration column for each ``*Time`` column."""
    parsed = cleaning.parse_time_durations(read_landed(spark, source_dir, "billing_items"))
    added = [c for c in parsed.columns if c.endswith("_td")]
    return parsed.select(*_BILLING_KEY, *[c[:-3] for c in added], *added)


def combine_date_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing items with ``CreationDateTime`` from the creation date and time."""
    combined = cleaning.combine_date_time(read_landed(spark, source_dir, "billing_items"))
    return combined.select(*_BILLING_KEY, "CreationDate", "CreationTime", "CreationDateTime")


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column of the flattened sales order headers."""
    return profiling.column_profile(flatten_nested(spark, source_dir))


# Extracts of the interactive sales and billing extract, with their keys.
EXTRACTED = {
    "sales_orders": ("SalesOrder",),
    "sales_order_items": ("SalesOrder", "SalesOrderItem"),
    "billing_items": ("BillingDocument", "BillingDocumentItem"),
    "profit_centers": ("ProfitCenter",),
}


def _with_key_rows(kept: DataFrame, landed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``KeyRows``: how many landed rows have the row's key (NULL equal to NULL)."""
    counts = landed.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("KeyRows"))
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return kept.join(counts, same_key, "left").drop(*[f"_{k}" for k in keys])


def profit_center_names(texts: DataFrame, language: str = DESCRIPTION_LANGUAGE) -> DataFrame:
    """One name per profit centre: in ``language``, else in the first other one that it has."""
    ranked = texts.withColumn("other", F.col("Language") != F.lit(language))
    return first_per_key(ranked, ["ProfitCenter"], ["other", "Language"],
                         columns=["ProfitCenterName", "ProfitCenterLongName"])


def sales_billing_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales orders, their items, billing items and named profit centres in one table to explore.

    ``Entity`` names the extract a row comes from; columns that an extract lacks are NULL.
    Dates are decoded, times are durations too (``*_td``), and both are combined to
    date-times. Exact repeated rows appear once, and of re-fetched billing items the first
    copy. ``KeyRows`` counts the landed rows with the same key, so a key is unique in its
    extract where it is 1.
    """
    parts = []
    for name, keys in EXTRACTED.items():
        landed = cleaning.drop_protocol_columns(cleaning.flatten_nested(read_landed(spark, source_dir, name)))
        if name == "billing_items":
            kept = first_per_key(landed, keys, ["page_no", "page_row"], columns=BILLING_ITEM_COLUMNS)
        else:
            kept = landed.distinct()
        if name == "profit_centers":
            names = profit_center_names(read_landed(spark, source_dir, "profit_center_texts"))
            kept = kept.join(names, "ProfitCenter", "left")
        timed = cleaning.combine_date_time(cleaning.parse_time_durations(kept))
        dated = cleaning.parse_suffix_dates(timed)
        parts.append(_with_key_rows(dated, landed, keys).select(F.lit(name).alias("Entity"), "*"))
    return union_batches(parts)
