"""The models agree with their reference SQL on the landed test tables, odd rows included."""

from __future__ import annotations

import pytest

from support import AS_OF, assert_same_bag, data_dir, duck_for, duck_rows, spark_rows
from stockwise.plans import jobs, sqltext

# query name -> (job, job parameters, SQL parameters)
CASES = {
    "stock_type_pivot": (jobs.stock_type_pivot, {}, {}),
    "future_demand": (jobs.future_demand, {"as_of": AS_OF}, {"as_of": AS_OF}),
    "open_purchase_supply": (jobs.open_purchase_supply, {"as_of": AS_OF}, {"as_of": AS_OF}),
    "product_dimension": (jobs.product_dimension, {}, {}),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_model_matches_reference_sql(spark, name, folder):
    job, kwargs, params = CASES[name]
    source = data_dir(folder)
    df = job(spark, source, **kwargs)
    cols, expected = duck_rows(duck_for(source), sqltext.load(name, **params))
    assert df.columns == cols
    assert_same_bag(spark_rows(df), expected, f"{name} on {folder}")
