"""Command line: run a named query over a dataset folder, or a run job.

    python -m dimhistory query point_in_time_members /data/members --out /data/out/pit
    python -m dimhistory first-run /data/members /data/members/history 20180531
    python -m dimhistory monthly-run /data/members /data/members/history 20180630 --quarantine /data/q
    python -m dimhistory replay /data/members /data/members/history --run-log /data/members/runs

The Spark session comes from the environment (``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="dimhistory", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run a named query and show or write its rows")
    q.add_argument("name")
    q.add_argument("tables_dir")
    q.add_argument("--out", help="write the rows as Parquet to this folder instead of showing them")
    for name in ("first-run", "monthly-run"):
        r = sub.add_parser(name, help=f"{name.replace('-', ' ')} of the member history")
        r.add_argument("tables_dir", help="folder holding member_snapshot.parquet")
        r.add_argument("history_path")
        r.add_argument("run_date", help="yyyyMMdd")
        r.add_argument("--quarantine", help="folder for keys that cannot be versioned")
    r = sub.add_parser("replay", help="apply every snapshot date not yet committed, in order")
    r.add_argument("tables_dir")
    r.add_argument("history_path")
    r.add_argument("--run-log")
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName("dimhistory").getOrCreate()
    from dimhistory.plans import jobs
    from dimhistory.plans.registry import QUERIES
    from dimhistory.plans.run_log import RunLog
    from dimhistory.sources.tables import read_table

    if args.command == "query":
        if args.name not in QUERIES:
            print(f"unknown query {args.name!r}; known: {', '.join(sorted(QUERIES))}", file=sys.stderr)
            return 2
        df = QUERIES[args.name](spark, args.tables_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return 0
    snapshots = read_table(spark, args.tables_dir, "member_snapshot")
    if args.command == "first-run":
        result = jobs.first_run(spark, snapshots, args.history_path, args.run_date, quarantine_path=args.quarantine)
    elif args.command == "monthly-run":
        result = jobs.monthly_run(spark, snapshots, args.history_path, args.run_date,
                                  quarantine_path=args.quarantine)
    else:
        log = RunLog(spark, args.run_log) if args.run_log else None
        results = jobs.replay_pending(spark, snapshots, args.history_path, run_log=log)
        print(f"applied {len(results)} dates: {', '.join(str(r.run_date) for r in results)}")
        return 0
    print(f"{result.run_date}: {'committed' if result.committed else 'nothing to change'}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
