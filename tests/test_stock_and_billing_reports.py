"""Transfers, quarantined rows and profit centre amounts against plain loops and SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from support import assert_same_bag, data_dir, duck_for, duck_rows, spark_rows

from stockwise.plans import jobs
from stockwise.plans.billing import profit_center_billing
from stockwise.plans.quarantine import REFERENCES, orphan_row_quarantine
from stockwise.plans.transfers import stock_transfer_proposals
from stockwise.sources.landed import read_landed, read_table


def test_example_of_two_givers_and_two_takers(spark):
    stock = [("M", "1", "a", "EA", 6), ("M", "1", "b", "EA", 4), ("M", "2", "a", "EA", 0), ("M", "2", "b", "EA", None), ("M", "3", "a", "KG", 9)]
    sales = [("M", "2", "a", 5), ("M", "2", "b", 3)]
    place = "Material string, Plant string, StorageLocation string"
    inventory = spark.createDataFrame(stock, f"{place}, MaterialBaseUnit string, ValuateFreeStock int")
    open_sales = spark.createDataFrame(sales, f"{place}, OpenConfdDelivQtyInOrdQtyUnit int")
    moved = stock_transfer_proposals(inventory, open_sales)
    rows = {(r.FromStorageLocation, r.ToStorageLocation): int(r.TransferQty) for r in moved.collect()}
    assert rows == {("a", "a"): 5, ("a", "b"): 1, ("b", "b"): 2}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transfers_match_a_plain_loop(spark, folder):
    source = data_dir(folder)
    key = ("Material", "Plant", "StorageLocation")
    sold = {tuple(r[k] for k in key): r.OpenConfdDelivQtyInOrdQtyUnit or 0 for r in jobs.sales_demand(spark, source).collect()}
    lines = defaultdict(lambda: ([], []))
    for r in jobs.inventory_balances(spark, source).collect():
        balance = Decimal(r.ValuateFreeStock or 0) - sold.get(tuple(r[k] for k in key), 0)
        if balance:
            lines[r.Material, r.MaterialBaseUnit][balance < 0].append([-abs(balance), r.Plant, r.StorageLocation])
    expected = []
    for group, sides in lines.items():
        give, take = (sorted(side, key=lambda x: (x[0], x[1], x[2] is not None, x[2] or "")) for side in sides)
        while give and take:
            moved = min(-give[0][0], -take[0][0])
            expected.append((*group, *give[0][1:], *take[0][1:], moved))
            for side in (give, take):
                side[0][0] += moved
                if not side[0][0]:
                    side.pop(0)
    assert expected
    assert Counter(map(tuple, jobs.stock_transfer_proposals(spark, source).collect())) == Counter(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_orphans_match_sql_and_are_kept_unchanged(spark, scratch, folder):
    source, target = data_dir(folder), str(scratch / f"quarantine-{folder}")
    report = {(r[0], r[1]): tuple(r)[2:] for r in orphan_row_quarantine(spark, source, target).collect()}
    duck = duck_for(source)
    assert len(report) == len(REFERENCES) == 10
    for ref in REFERENCES:
        blank = " or ".join(f"coalesce(trim({c}, ' '), '') = ''" for c in ref.columns)
        same = " and ".join(f"p.{k} = c.{c}" for c, k in zip(ref.columns, ref.key, strict=True))
        orphan = f"not ({blank}) and not exists (select 1 from {ref.parent} p where {same})"
        counts = duck.sql(f"select count(*), count(*) filter ({blank}) from {ref.child}").fetchall()[0]
        columns = ", ".join(c for c in read_landed(spark, source, ref.child).columns if c not in ("__metadata", "to_Item"))
        _, rows = duck_rows(duck, f"select {columns} from {ref.child} c where {orphan}")
        assert report[ref.child, ref.parent] == (*counts, len(rows))
        kept = read_table(spark, f"{target}/QUA_{ref.child}_{ref.parent}")
        assert_same_bag(spark_rows(kept.select(*columns.split(", "))), rows, f"{ref.child} without {ref.parent}")


PROFIT_CENTER_SQL = """
with first as (select *, 'PC' || lpad((page_row % 3)::text, 2, '0') as center from billing_items
               qualify row_number() over (partition by BillingDocument, BillingDocumentItem order by page_no, page_row) = 1),
     gone as (select BillingDocument from billing_headers
              where BillingDocumentIsCancelled or trim(coalesce(CancelledBillingDocument, ''), ' ') <> '')
select center, date_trunc('month', epoch_ms(regexp_extract(BillingDocumentDate, '(-?\\d+)', 1)::bigint))::date, TransactionCurrency,
       case center when 'PC01' then 'One' end, case center when 'PC02' then 'C2' end, null,
       coalesce(sum(NetAmount::decimal(18, 3)), 0), count(*)
from first where BillingDocument not in (select BillingDocument from gone) group by all
"""


def test_profit_center_amounts_match_sql(spark):
    source = data_dir("sf0.01")
    items = read_landed(spark, source, "billing_items")
    items = items.withColumn("ProfitCenter", F.concat(F.lit("PC"), F.lpad((F.col("page_row") % 3).cast("string"), 2, "0")))
    centers = spark.createDataFrame([("PC02", "C2", None), ("PC09", "C9", "S")], "ProfitCenter string, CompanyCode string, Segment string")
    texts = spark.createDataFrame([("PC01", "EN", "One"), ("PC01", "DE", "Eins"), ("PC02", "DE", "Zwei")], "ProfitCenter string, Language string, ProfitCenterName string")
    found = profit_center_billing(items, read_landed(spark, source, "billing_headers"), centers, texts)
    assert_same_bag(spark_rows(found), duck_rows(duck_for(source), PROFIT_CENTER_SQL)[1], "profit centres")
