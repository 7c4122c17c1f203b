"""Run one job from the command line.

    python -m stockwise availability_mart --source /data/landed --as-of 2025-07-01
    python -m stockwise negative_atp_locations --source /data/landed --show 20
    python -m stockwise inventory_balances --source /data/landed --output /data/out/inventory

Jobs that store tables write them below ``--table-dir`` (default: the session's
warehouse directory). ``--output`` additionally writes the job's result as Parquet to a folder that
must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stockwise.plans import jobs, refresh, staging
from stockwise.session import TABLE_DIR_CONF, build_session
from stockwise.sinks import jobs as sink_jobs
from stockwise.sources import jobs as source_jobs
from stockwise.streaming import product_changes

MODULES = (jobs, staging, refresh, source_jobs, sink_jobs, product_changes)


def available_jobs() -> dict[str, object]:
    """Public functions of the job modules that take ``(spark, source_dir, ...)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m stockwise", description="Run one stockwise job.")
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("--source", required=True, help="folder of landed <extract>.parquet tables")
    parser.add_argument("--as-of", help="as-of date (YYYY-MM-DD) for jobs that take one")
    parser.add_argument("--table-dir", help="folder for stored tables")
    parser.add_argument("--master", help="Spark master, for a run outside a cluster")
    parser.add_argument("--output", help="also write the result as Parquet here")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    extra = {TABLE_DIR_CONF: args.table_dir} if args.table_dir else {}
    spark = build_session(app_name=f"stockwise-{args.job}", master=args.master, extra=extra)
    fn = catalog[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    result = fn(spark, args.source, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
