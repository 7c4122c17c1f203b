"""Billed amounts per day, kept current while billing pages land.

Each micro-batch of landed billing items is reduced to the first fetched row per item
and compared with the items counted so far. It then stores two things: the items it
counted (in ``items``) and the new totals (in ``totals``), which are the last totals plus
what the batch changed. Old items are never summed again.

An item counts with its first fetched row, by page and row. If an earlier page lands
late, its row takes the place of the one counted before, so the totals don't depend on
how the pages were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.dates import epoch_to_date
from stockwise.functions.quantities import to_quantity, wide, zero_if_null
from stockwise.operators.aggregations import first_per_key
from stockwise.plans.billing import cancelled_documents
from stockwise.schemas import BILLING_ITEMS
from stockwise.session import checkpoint_root, source_tag
from stockwise.sources.landed import landed_path, read_landed
from stockwise.streaming.batches import committed_snapshots, is_file, landing_identity, new_snapshot, stream_path

ITEM_KEY = ["BillingDocument", "BillingDocumentItem"]
FETCHED = ["page_no", "page_row"]
TOTAL_KEY = ["BillingDay", "SalesOrganization", "TransactionCurrency"]
ITEM_COLUMNS = [*ITEM_KEY, *FETCHED, *TOTAL_KEY, "Amount"]
TOTALS_SCHEMA = ("BillingDay date, SalesOrganization string, TransactionCurrency string, "
                 "BilledAmount decimal(38,3), BilledItems bigint")


def counted_items(items: DataFrame, headers: DataFrame) -> DataFrame:
    """The first fetched row of each billing item whose document isn't cancelled, with its day and amount."""
    rows = items.select(
        *ITEM_KEY, *FETCHED, epoch_to_date("BillingDocumentDate").alias("BillingDay"), "SalesOrganization",
        "TransactionCurrency", zero_if_null(to_quantity("NetAmount")).alias("Amount"))
    return first_per_key(rows, ITEM_KEY, FETCHED).join(cancelled_documents(headers), "BillingDocument", "left_anti")


def add_up(*parts: DataFrame) -> DataFrame:
    """One total per day, organisation and currency; groups without items go."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy(*TOTAL_KEY).agg(
        wide(F.sum("BilledAmount"), 3).alias("BilledAmount"), F.sum("BilledItems").alias("BilledItems"),
    ).filter("BilledItems > 0")


def _counts(items: DataFrame, sign: int) -> DataFrame:
    return items.select(*TOTAL_KEY, wide(F.col("Amount") * sign, 3).alias("BilledAmount"),
                        F.lit(sign).cast("bigint").alias("BilledItems"))


class TotalsWriter:
    """``foreachBatch`` function that turns each batch of billing items into the next totals."""

    def __init__(self, state: str, base_dir: str):
        self.items = f"{state.rstrip('/')}/items"
        self.totals = f"{state.rstrip('/')}/totals"
        self.base_dir = base_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = committed_snapshots(spark, self.totals)
        if batch_id in done:
            return
        earlier = {b: path for b, path in committed_snapshots(spark, self.items).items() if b < batch_id}
        found = counted_items(batch, read_landed(spark, self.base_dir, "billing_headers"))
        replaced = None
        if earlier:
            # Only the items of this batch are looked up among those counted before.
            counted = spark.read.parquet(*earlier.values()).join(found.select(*ITEM_KEY), ITEM_KEY, "left_semi")
            before = first_per_key(counted, ITEM_KEY, FETCHED)
            known = before.select(*ITEM_KEY, F.struct(*FETCHED).alias("_known"))
            found = found.join(known, ITEM_KEY, "left").filter(
                F.col("_known").isNull() | (F.struct(*FETCHED) < F.col("_known")))
            replaced = before
        target = new_snapshot(self.items, batch_id)
        found.select(*ITEM_COLUMNS).write.mode("errorifexists").parquet(target)
        new = spark.read.parquet(target)
        parts = [_counts(new, 1)]
        if replaced is not None:
            parts.append(_counts(replaced.join(new.select(*ITEM_KEY), ITEM_KEY, "left_semi"), -1))
        last = [b for b in done if b < batch_id]
        if last:
            parts.append(spark.read.parquet(done[max(last)]))
        add_up(*parts).write.mode("errorifexists").parquet(new_snapshot(self.totals, batch_id))


def current_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The totals after the last finished batch; empty before the first."""
    done = committed_snapshots(spark, f"{checkpoint.rstrip('/')}/state/totals")
    return spark.read.schema(TOTALS_SCHEMA).parquet(done[max(done)]) if done else spark.createDataFrame([], TOTALS_SCHEMA)


def totals_checkpoint(spark: SparkSession, source_dir: str, items_path: str) -> str:
    """Checkpoint for one landing of the headers and, if they are a single file, of the items."""
    landed = [source_dir, landing_identity(spark, landed_path(source_dir, "billing_headers")), items_path]
    if is_file(spark, items_path):
        landed.append(landing_identity(spark, items_path))
    return f"{checkpoint_root(spark)}/stockwise/live_billing_totals/{source_tag('|'.join(landed))}"


def live_billing_totals(spark: SparkSession, source_dir: str, items_path: str | None = None,
                        files_per_batch: int | None = None, checkpoint: str | None = None,
                        every: str | None = None) -> DataFrame:
    """Billed amount and items per day, organisation and currency, after all billing pages landed so far.

    Running it again applies only new pages. With ``every`` (such as ``"1 minute"``) the stream goes
    on until it is stopped; read :func:`current_totals` of its checkpoint meanwhile.
    """
    items_path = items_path or landed_path(source_dir, "billing_items")
    checkpoint = checkpoint or totals_checkpoint(spark, source_dir, items_path)
    reader = spark.readStream.schema(BILLING_ITEMS).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (reader.parquet(stream_path(spark, items_path)).writeStream
             .foreachBatch(TotalsWriter(f"{checkpoint.rstrip('/')}/state", source_dir))
             .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    query.awaitTermination()
    return current_totals(spark, checkpoint)
