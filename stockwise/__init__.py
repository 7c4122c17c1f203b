"""stockwise: inventory availability on Spark.

Turns landed ERP extracts (stock, sales orders, purchase orders, products and a
product-hierarchy sheet) into typed staging tables and reports how much of each
material is available to promise at each plant and storage location.

Layout:

* ``functions``  column expressions: epoch dates, durations, calendar, quantities, text.
* ``operators``  reusable DataFrame steps: filters, joins, aggregates, windows, cleaning,
  profiling, ordering.
* ``sources``    readers: landed Parquet extracts, JSON page envelopes, keyset-paged
  scans, delimited files, the date range source.
* ``sinks``      writers: typed table creation, replace, append, delimited exports,
  keyed upsert.
* ``plans``      the business models and jobs (inventory, demand, supply, products,
  availability mart, staging load, calendar).
* ``streaming``  the product change stream.
"""

__version__ = "0.1.0"
