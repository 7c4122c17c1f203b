"""JSON page envelopes of an OData v2 entity: ``{"d": {"results": [records]}}``.

Pages are read in parallel by Spark's JSON reader with a declared schema and the
records are unnested with ``inline``. A page without the envelope fails the job
(``raise_error`` inside the plan), unless leniency is asked for, in which case the
page adds no rows. An empty results list adds nothing either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = "d"
RESULTS = "results"


def page_schema(record: T.StructType) -> T.StructType:
    """Schema of one page document around the record schema."""
    return T.StructType([
        T.StructField(ENVELOPE, T.StructType([T.StructField(RESULTS, T.ArrayType(record))])),
    ])


def read_json_pages(spark: SparkSession, path: str, record: T.StructType, lenient: bool = False,
                    multi_line: bool = False) -> DataFrame:
    """Records of every page under ``path`` with the declared record schema.

    A damaged page fails the read in either mode; ``lenient`` only accepts whole pages without the envelope.
    ``multi_line`` reads one pretty-printed page per file; otherwise each line is a page.
    """
    pages = (
        spark.read.schema(page_schema(record))
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .json(path)
    )
    results = F.col(f"{ENVELOPE}.{RESULTS}")
    if lenient:
        pages = pages.filter(results.isNotNull())
        records = results
    else:
        records = F.when(results.isNull(), F.raise_error(F.lit("page without the d.results envelope"))
                         .cast(T.ArrayType(record))).otherwise(results)
    return pages.select(F.inline(records))


def write_json_pages(records: DataFrame, path: str, page_size: int = 5000, leave_out_nulls: bool = False) -> None:
    """Write records as page documents of at most ``page_size`` records, one page per line.

    Fields that are NULL are written as such, or left out of their record with ``leave_out_nulls``.

    Pages are numbered within each partition by the record's position there, so a
    page never gathers more than ``page_size`` records, however skewed the data.
    """
    cols = records.columns
    # monotonically_increasing_id keeps the record's position within its partition in the low 33 bits.
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    paged = records.select(
        F.struct(*[F.col(f"`{c}`") for c in cols]).alias("record"),
        F.spark_partition_id().alias("part"),
        F.floor(position / F.lit(int(page_size))).alias("page"),
    )
    pages = paged.groupBy("part", "page").agg(F.collect_list("record").alias(RESULTS))
    pages.select(F.to_json(F.struct(F.struct(F.col(RESULTS)).alias(ENVELOPE)), {"ignoreNullFields": str(leave_out_nulls).lower()})
                 .alias("value")).write.mode("errorifexists").text(path)
