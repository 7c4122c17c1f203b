"""Product change stream: landed change pages applied to the product snapshot.

Change pages are read as a file stream; each micro-batch is merged into the
latest snapshot and written as a new snapshot folder named by the batch id. The
stream's checkpoint replaces a stored "last run" time:

* after a restart the stream resumes after the last committed batch;
* a replayed batch finds its snapshot already committed and changes nothing;
* a snapshot counts only once its ``_SUCCESS`` marker exists, so readers never
  see a partial one.

The latest version of a product wins: latest change instant, then a change over
the starting snapshot, then later landing time, page and row. The snapshot keeps
these ordering fields, so a late change older than the current version never
replaces it, in whichever batch it arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.functions.dates import epoch_millis, epoch_to_timestamp
from stockwise.operators.aggregations import last_per_key
from stockwise.schemas import PRODUCT_CHANGES, PRODUCT_COLUMNS
from stockwise.session import checkpoint_root, source_tag
from stockwise.sources.landed import landed_path, read_landed
from stockwise.streaming.batches import committed_snapshots, is_file, landing_identity, new_snapshot, stream_path

ORDER_COLUMNS = ("_instant", "_is_change", "_landed_at", "_page_no", "_page_row")
# Layout and merge-rule version of the stored stream state; a new version starts from a fresh state.
STATE_VERSION = "state-2"


def _versioned(df: DataFrame, is_change: bool) -> DataFrame:
    cols = [F.col(c) for c in PRODUCT_COLUMNS]
    if is_change:
        extra = [F.col("landed_at").alias("_landed_at"), F.col("page_no").alias("_page_no"),
                 F.col("page_row").alias("_page_row")]
    else:
        extra = [F.lit(None).cast("timestamp_ntz").alias("_landed_at"), F.lit(None).cast("bigint").alias("_page_no"),
                 F.lit(None).cast("int").alias("_page_row")]
    return df.select(*cols, epoch_millis(F.col("LastChangeDateTime")).alias("_instant"),
                     F.lit(1 if is_change else 0).alias("_is_change"), *extra)


def merge_latest(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Latest version per product of a snapshot (with ordering fields) and a batch of change rows.

    ``current`` has one row per product. The batch is reduced before it meets the snapshot,
    so a batch small enough to broadcast leaves the snapshot's rows where they are.
    """
    columns = [*PRODUCT_COLUMNS, *ORDER_COLUMNS]
    version = F.struct(*ORDER_COLUMNS, *PRODUCT_COLUMNS)
    newest = last_per_key(_versioned(changes, True), ["Product"], _version_order(), columns=columns)
    updates = newest.select("Product", version.alias("_update"))
    kept = current.withColumn("_version", version).select("Product", "_version").join(updates, "Product", "left")
    known = current.select("Product").join(newest.select("Product"), "Product", "left_semi")
    added = newest.join(known, "Product", "left_anti")
    return kept.select(F.greatest("_version", "_update").alias("_latest")).select(
        *[F.col(f"_latest.{c}").alias(c) for c in columns]).unionByName(added.select(*columns))


def _version_order() -> list[Column]:
    """Versions tied on every ordering field are ordered by their values, so the pick is deterministic."""
    return [F.col(c) for c in ORDER_COLUMNS] + [F.struct(*[F.col(c) for c in PRODUCT_COLUMNS])]


def version_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each product with the time span in which it was valid.

    Of versions with the same change instant the one that :func:`merge_latest` would choose
    stays, so the current rows are its result. A late change takes its place by its instant.
    """
    both = _versioned(products, False).unionByName(_versioned(changes, True))
    versions = last_per_key(both, ["Product", "_instant"], _version_order(), columns=PRODUCT_COLUMNS)
    following = F.lead("ValidFrom").over(Window.partitionBy("Product").orderBy("_instant"))
    return (
        versions.withColumn("ValidFrom", epoch_to_timestamp("LastChangeDateTime"))
        .withColumn("ValidTo", following)
        .select(*PRODUCT_COLUMNS, "ValidFrom", "ValidTo", F.col("ValidTo").isNull().alias("IsCurrent"))
    )


class SnapshotWriter:
    """``foreachBatch`` function that turns each change batch into the next snapshot."""

    def __init__(self, snapshots: str, base_dir: str):
        self.snapshots = snapshots.rstrip("/")
        self.base_dir = base_dir

    def starting_snapshot(self, spark: SparkSession) -> DataFrame:
        landed = _versioned(read_landed(spark, self.base_dir, "products"), False)
        return last_per_key(landed, ["Product"], _version_order(), columns=[*PRODUCT_COLUMNS, *ORDER_COLUMNS])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = committed_snapshots(spark, self.snapshots)
        if batch_id in done:
            return
        earlier = [b for b in done if b < batch_id]
        current = spark.read.parquet(done[max(earlier)]) if earlier else self.starting_snapshot(spark)
        merged = merge_latest(current, batch)
        merged.write.mode("errorifexists").parquet(new_snapshot(self.snapshots, batch_id))


def latest_snapshot(spark: SparkSession, snapshots: str) -> DataFrame | None:
    done = committed_snapshots(spark, snapshots)
    if not done:
        return None
    return spark.read.parquet(done[max(done)]).select(*PRODUCT_COLUMNS)


def snapshots_of(checkpoint: str) -> str:
    """Folder of the snapshots that belong to a checkpoint. It lies inside, so neither is ever used with another."""
    return f"{checkpoint.rstrip('/')}/snapshots"


def stream_checkpoint(spark: SparkSession, source_dir: str, changes_path: str | None = None) -> str:
    """Checkpoint of the stream for one input folder, under the checkpoint root.

    State belongs to one landing of the starting products, and of the changes if they are
    a single file: after either is landed again the stream starts anew. Files that are added
    to a folder of changes continue the stream; those already there must not be rewritten.
    """
    changes = changes_path or landed_path(source_dir, "product_changes")
    landed = [source_dir, landing_identity(spark, landed_path(source_dir, "products")), changes]
    if is_file(spark, changes):
        landed.append(landing_identity(spark, changes))
    return f"{checkpoint_root(spark)}/stockwise/product_change_stream/{STATE_VERSION}/{source_tag('|'.join(landed))}"


def run_product_change_stream(spark: SparkSession, source_dir: str, changes_path: str | None = None,
                              files_per_batch: int | None = None, checkpoint: str | None = None) -> DataFrame:
    """Apply every change page landed so far, then return the latest snapshot.

    Runs with ``availableNow``: it processes what has landed, in as many batches as
    ``files_per_batch`` makes, and stops. Running it again only applies new pages.
    """
    checkpoint = checkpoint or stream_checkpoint(spark, source_dir, changes_path)
    snapshots = snapshots_of(checkpoint)
    path = stream_path(spark, changes_path or landed_path(source_dir, "product_changes"))
    # Page files may land in sub-folders of the landing folder.
    reader = spark.readStream.schema(PRODUCT_CHANGES).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    changes = reader.parquet(path)
    query = (changes.writeStream.foreachBatch(SnapshotWriter(snapshots, source_dir))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    snapshot = latest_snapshot(spark, snapshots)
    if snapshot is None:
        starting = read_landed(spark, source_dir, "products").select(*PRODUCT_COLUMNS)
        return starting
    return snapshot


def start_product_change_stream(spark: SparkSession, source_dir: str, every: str = "1 minute",
                                changes_path: str | None = None, files_per_batch: int | None = None,
                                checkpoint: str | None = None):
    """Keep applying change pages as they land, one micro-batch every ``every``; returns the running query.

    By default it uses the same checkpoint and snapshots as :func:`run_product_change_stream`,
    so the two can take turns; read the current snapshot with :func:`latest_snapshot`.
    """
    checkpoint = checkpoint or stream_checkpoint(spark, source_dir, changes_path)
    snapshots = snapshots_of(checkpoint)
    path = stream_path(spark, changes_path or landed_path(source_dir, "product_changes"))
    # Page files may land in sub-folders of the landing folder.
    reader = spark.readStream.schema(PRODUCT_CHANGES).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return (reader.parquet(path).writeStream.foreachBatch(SnapshotWriter(snapshots, source_dir))
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())


def product_change_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product snapshot after applying every landed change page of ``source_dir``."""
    return run_product_change_stream(spark, source_dir)


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each product of ``source_dir``, with the time span in which it was valid."""
    return version_history(read_landed(spark, source_dir, "products"),
                           read_landed(spark, source_dir, "product_changes"))
