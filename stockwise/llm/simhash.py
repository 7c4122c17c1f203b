"""Near-duplicate documents by 64-bit similarity fingerprints within a small bit distance.

Two fingerprints that differ in at most ``2 r`` bits have a common variant within
``r`` bits of each. So every distinct fingerprint emits all its variants within
half the distance, and fingerprints that meet on a variant are the candidates.
Nothing is missed, and a variant is shared by at most as many fingerprints as it
has neighbours, however many documents are copies of each other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.llm.components import connected_components
from stockwise.llm.tables import DOC_KEY, LOWEST_ID, TEXT_KEY, read_table, stored, text_key, with_keys

BITS = 64
SEED = 42


def fingerprint_of(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one text, as an unsigned integer.

    Words are runs of bytes other than ASCII white space, with A-Z lowered. A text
    shorter than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(run, SEED) for run in runs], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: str, shingle: int) -> Column:
    """The fingerprint of a text column, as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint_of(t.as_py(), shingle) for t in texts], np.uint64)
        return pa.array(values.view(np.int64))

    return of(F.col(text).cast("binary"))


def variants(value: Column, distance: int) -> Column:
    """Array of all values within ``distance`` bits of ``value``, itself included."""
    masks = [sum(1 << i for i in chosen) for d in range(distance + 1) for chosen in combinations(range(BITS), d)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    return F.transform(F.lit(signed).cast("array<long>"), lambda mask: value.bitwiseXOR(mask))


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that join all values of ``fingerprint`` within ``max_distance`` bits, directly or by a chain.

    Fingerprints meeting on a variant are linked to the smallest of them. A pair is
    kept if its distance holds; with an odd distance, pairs one bit too far also meet,
    so every pair of a meeting is verified there.
    """
    radius = (max_distance + 1) // 2
    met = prints.select("fingerprint", F.explode(variants(F.col("fingerprint"), radius)).alias("variant"))
    if max_distance % 2 == 0:
        met = met.select(
            F.col("fingerprint").alias("a"), F.min("fingerprint").over(Window.partitionBy("variant")).alias("b")
        )
    else:
        met = met.groupBy("variant").agg(F.array_sort(F.collect_set("fingerprint")).alias("all")).filter("size(all) > 1")
        met = met.select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b"))
    far = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return met.filter((F.col("a") > F.col("b")) & (far <= max_distance)).distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str, text: str, shingle: int, max_distance: int) -> DataFrame:
    """One row per document: ``doc_id, text_key, fingerprint, component, component_id``.

    ``component`` is the smallest fingerprint reachable over links, and
    ``component_id`` the smallest id. Null and empty texts
    have fingerprint 0 and are linked like any other. Repeated rows and ids are kept,
    one output row each. An empty table gives an empty result. Other columns are not
    read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("text_key"), fingerprint(text, shingle).alias("fingerprint"))
    rows = stored(rows, "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(fingerprint_links(prints, max_distance))
    prints = prints.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    first = prints.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = prints.join(first, "component").select("fingerprint", "component", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "component", "component_id")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: 3-word shingles, at most 2 differing bits."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"), "doc_id", "text", shingle=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` with one document left of each near-duplicate group, the one with the smallest id.

    Rows that repeat both id and text count once. Where a group holds several texts
    under its smallest id, the one with the smallest hash stays.
    """
    groups = near_duplicate_groups(docs, "doc_id", "text", shingle, max_distance)
    keys = F.struct(F.coalesce("doc_id", F.lit(LOWEST_ID)).alias(DOC_KEY), F.col("text_key").alias(TEXT_KEY))
    # Groups are told apart by fingerprint component, as ids may be null.
    keep = groups.groupBy("component").agg(F.min(keys).alias("kept")).select("kept.*")
    return with_keys(docs).join(keep, [DOC_KEY, TEXT_KEY]).dropDuplicates([DOC_KEY, TEXT_KEY]).select(*docs.columns)
