"""Command line for the nightly job: ``python -m tidemark RAW_DIR ROOT [options]``.

Loads, checks and gates the selected tables of the five built-in specs, or of those in a YAML file, prints
one audit summary line per table, and exits with status 1 when the quality gate
fails (status 2 when a load itself fails).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("raw_dir", help="folder holding the raw tables (<table>.parquet)")
    parser.add_argument("root", help="folder for cleaned tables and the audit log")
    parser.add_argument("--batch-id", default="manual")
    parser.add_argument("--tables", nargs="*", default=None, help="table names to run (default: all)")
    parser.add_argument("--specs", help="YAML file with the table specs to use instead of the built-in ones")
    parser.add_argument("--database", help="catalog database in which every loaded table, and AUDIT_SUMMARY, can be queried by name")
    parser.add_argument("--source-system", default="PMS")
    parser.add_argument("--checks-only", action="store_true", help="run checks and gate without loading")
    parser.add_argument("--rerun-failed", action="store_true",
                        help="run only the tables that failed in the latest batch of the audit log")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from tidemark.operators.audit import audit_summary, latest_batch_failures
    from tidemark.plans.domain import SPECS
    from tidemark.plans.load import Warehouse, describe_error
    from tidemark.plans.pipeline import QualityGateError, check_and_gate, run
    from tidemark.session import enable_adaptive
    from tidemark.spec import RunContext, specs_from_yaml

    specs = SPECS
    if args.specs:
        with open(args.specs, encoding="utf-8") as f:
            specs = specs_from_yaml(f.read())
    spark = SparkSession.builder.appName("tidemark").getOrCreate()
    enable_adaptive(spark)
    wh = Warehouse.at(spark, args.raw_dir, args.root, args.database)
    ctx = RunContext(batch_id=args.batch_id, source_system=args.source_system,
                     clock=dt.datetime.now(dt.timezone.utc))
    tables = args.tables
    if args.rerun_failed:
        wh.audit.ensure()
        tables = [r["TABLE_NAME"] for r in latest_batch_failures(wh.audit.read()).collect()]
        if not tables:
            print("no failed tables in the latest batch")
            return 0
    status = 0
    try:
        if args.checks_only:
            check_and_gate(wh, specs, ctx, tables)
        else:
            run(wh, specs, ctx, tables)
    except QualityGateError as failed:
        print(failed.summary, file=sys.stderr)
        status = 1
    except Exception as exc:
        print(f"load failed: {describe_error(exc)}", file=sys.stderr)
        status = 2
    if wh.audit.store.exists(wh.audit.name):
        summary = audit_summary(wh.audit.read())
        rows = (summary.where((summary.BATCH_ID == ctx.batch_id) & (summary.RECENCY_RANK == 1))
                .select("TABLE_NAME", "LOAD_STRATEGY", "ROWS_LOADED", "HEALTH_STATUS").collect())
        for r in rows:
            print(f"{r.TABLE_NAME}\t{r.LOAD_STRATEGY}\t{r.ROWS_LOADED}\t{r.HEALTH_STATUS}")
    return status


if __name__ == "__main__":
    sys.exit(main())
