"""Command line: refresh a warehouse from feed files, or run a named job.

    python -m strata refresh FEED_DIR --location PATH [--prefix P]
    python -m strata run JOB TABLE_DIR OUTPUT_PATH
    python -m strata list
"""

from __future__ import annotations

import argparse
import sys

from strata.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load feeds to bronze, silver, gold and the quality report")
    refresh.add_argument("feed_dir")
    refresh.add_argument("--location", required=True, help="folder for the warehouse tables")
    refresh.add_argument("--prefix", default="", help="prefix of the layer namespaces")
    run = sub.add_parser("run", help="run a named job over a folder of raw Parquet tables")
    run.add_argument("job")
    run.add_argument("table_dir")
    run.add_argument("output", help="Parquet folder for the result (must not exist)")
    sub.add_parser("list", help="list the named jobs")
    args = parser.parse_args(argv)

    from strata.jobs import registry

    if args.command == "list":
        print("\n".join(sorted(registry())))
        return 0
    spark = build_session(app_name=f"strata-{args.command}")
    if args.command == "refresh":
        from strata.plans.loads import refresh_warehouse
        from strata.sources.catalog import Warehouse

        refresh_warehouse(spark, args.feed_dir, Warehouse(spark, args.prefix, args.location)).show(truncate=False)
        return 0
    jobs = registry()
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m strata list'")
    jobs[args.job](spark, args.table_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
