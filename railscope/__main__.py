"""Command line: list the jobs, or run one over a folder of tables and store its result.

    python -m railscope list
    python -m railscope run atp_by_bureau --root /data/tables --out /data/reports/atp_by_bureau
    python -m railscope run atp_by_bureau --root /data/tables --show 20
    python -m railscope run atp_by_bureau --root /data/tables --jdbc-url jdbc:postgresql://db/reports \
        --table atp_by_bureau --jdbc-prop user=etl --jdbc-prop password=...

``--out`` must name a new folder; nothing existing is replaced.  ``--jdbc-url``
with ``--table`` replaces that database table with the result, as the
reporting database expects of every batch report.  Session
settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or ``--conf key=value``.
"""

from __future__ import annotations

import argparse
import sys

from railscope.plans.connectors import publish_report
from railscope.plans.registry import JOBS
from railscope.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="railscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="new folder for the result")
    run.add_argument("--format", default="parquet", help="output format for --out (parquet, json, csv, orc)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--jdbc-url", help="database whose --table the result replaces")
    run.add_argument("--table", help="database table replaced by the result (with --jdbc-url)")
    run.add_argument("--jdbc-prop", action="append", default=[], help="JDBC connection property key=value")
    run.add_argument("--master", help="Spark master, when not launched by spark-submit")
    run.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)
    if args.command == "run" and bool(args.jdbc_url) != bool(args.table):
        parser.error("--jdbc-url and --table go together")

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    extra = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(f"railscope-{args.job}", master=args.master, extra=extra)
    result = JOBS[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    if args.jdbc_url:
        publish_report(result, args.jdbc_url, args.table, dict(kv.split("=", 1) for kv in args.jdbc_prop))
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show and not args.jdbc_url:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
