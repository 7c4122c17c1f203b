"""Product dimension, product master and the product hierarchy.

The hierarchy code of a product comes from its sales-delivery rows: the first by
sales organisation, channel and hierarchy (NULLs last). Its first six characters
are the level-2 code, looked up as text in the hierarchy sheet.

The level-2 mapping has a few dozen codes that many products share, so it is
broadcast after a row-count check rather than joined by its hot prefix key; the
description and sales-delivery tables grow with the product count and are joined
by product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.operators.aggregations import first_per_key
from stockwise.operators.filters import code_equals
from stockwise.operators.joins import left_lookup, prefix_lookup
from stockwise.schemas import SALES_DELIVERY_COLUMNS

# Language of the product description the reports show.
DESCRIPTION_LANGUAGE = "EN"
# Length of the level-2 hierarchy code that prefixes longer hierarchy codes.
LEVEL2_LENGTH = 6
SALES_DELIVERY_ORDER = ("ProductSalesOrg", "ProductDistributionChnl", "ProductHierarchy")


def descriptions_in(descriptions: DataFrame, language: str = DESCRIPTION_LANGUAGE) -> DataFrame:
    """Product and description in one language code, compared exactly."""
    return code_equals(descriptions, "Language", language).select("Product", "ProductDescription")


def first_sales_delivery(sales_delivery: DataFrame) -> DataFrame:
    """One sales-delivery row per product: first by organisation, channel, hierarchy, NULLs last."""
    cols = [c for c in SALES_DELIVERY_COLUMNS]
    return first_per_key(sales_delivery.select(*cols), ["Product"], SALES_DELIVERY_ORDER, columns=cols)


def level2_map(hierarchy: DataFrame) -> DataFrame:
    """Distinct (level-2 code, name) pairs of the hierarchy sheet, codes kept as text."""
    return hierarchy.select(
        F.col("PH2Number").alias("ProductHierarchyLevel2Code"),
        F.col("PH2Name").alias("ProductHierarchyLevel2Name"),
    ).distinct()


def hierarchy_map_load(hierarchy: DataFrame) -> DataFrame:
    """The level-2 mapping table, sorted by code with NULL codes last."""
    return level2_map(hierarchy).orderBy(
        F.col("ProductHierarchyLevel2Code").asc_nulls_last(),
        F.col("ProductHierarchyLevel2Name").asc_nulls_last(),
    )


def hierarchy_prefix_join(sales_delivery: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Each sales-delivery row with the level-2 name of its hierarchy prefix (NULL if unmapped)."""
    rows = sales_delivery.select("Product", "ProductSalesOrg", "ProductDistributionChnl", "ProductHierarchy")
    joined = prefix_lookup(rows, "ProductHierarchy", level2_map(hierarchy),
                           "ProductHierarchyLevel2Code", LEVEL2_LENGTH)
    return joined.select("Product", "ProductSalesOrg", "ProductDistributionChnl", "ProductHierarchy",
                         "ProductHierarchyLevel2Name")


def product_hierarchies(products: DataFrame, sales_delivery: DataFrame) -> DataFrame:
    """Every product with its sales hierarchy code (NULL without sales-delivery rows)."""
    first = first_sales_delivery(sales_delivery).select("Product", "ProductHierarchy")
    return products.select("Product").distinct().join(first, "Product", "left")


def product_dimension(products: DataFrame, descriptions: DataFrame, sales_delivery: DataFrame,
                      hierarchy: DataFrame, language: str = DESCRIPTION_LANGUAGE) -> DataFrame:
    """One row per product with description, group, type, hierarchy and level-2 name."""
    # Product identifies a product row, so partitioning on it spreads evenly, and the
    # distinct and the joins by product all reuse this one exchange.
    base = products.select(
        F.col("Product"), F.col("ProductGroup"), F.col("ProductType"),
    ).repartition("Product").distinct()
    first = first_sales_delivery(sales_delivery).select("Product", "ProductHierarchy")
    dim = (
        base.join(descriptions_in(descriptions, language), "Product", "left")
        .join(first, "Product", "left")
    )
    dim = prefix_lookup(dim, "ProductHierarchy", level2_map(hierarchy), "ProductHierarchyLevel2Code",
                        LEVEL2_LENGTH)
    return dim.select(
        F.col("Product").alias("Material"),
        "ProductDescription",
        F.col("ProductGroup").alias("MaterialGroupCode"),
        "ProductType",
        "ProductHierarchy",
        "ProductHierarchyLevel2Name",
    )


def hierarchy_coverage_audit(products: DataFrame, sales_delivery: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Each hierarchy prefix in use, its level-2 name (NULL when unmapped) and its product count."""
    used = product_hierarchies(products, sales_delivery).select(
        "Product", F.substring(F.col("ProductHierarchy"), 1, LEVEL2_LENGTH).alias("HierarchyPrefix"),
    )
    counts = used.groupBy("HierarchyPrefix").agg(F.count(F.lit(1)).alias("Products"))
    names = level2_map(hierarchy)
    joined = counts.join(names, counts["HierarchyPrefix"] == names["ProductHierarchyLevel2Code"], "left")
    return joined.select("HierarchyPrefix", "ProductHierarchyLevel2Name", "Products")


def product_master(products: DataFrame) -> DataFrame:
    """The product table unchanged, every column in order."""
    return products.select("*")


def attribute_lookup_join(items: DataFrame, products: DataFrame, null_safe: bool = False) -> DataFrame:
    """Sales items with product type, group and base unit of their material; NULL without a match.

    A NULL material matches nothing unless ``null_safe`` is set.
    """
    attrs = products.select(F.col("Product").alias("Material"), "ProductType", "ProductGroup", "BaseUnit")
    left = items.select("SalesOrder", "SalesOrderItem", "Material")
    return left_lookup(left, attrs, ["Material"], null_safe).select(
        "SalesOrder", "SalesOrderItem", "Material", "ProductType", "ProductGroup", "BaseUnit",
    )
