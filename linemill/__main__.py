"""Command line: run one job over a tables folder, or over a folder of text files.

    python -m linemill list
    python -m linemill run friend_lists /data/tables --output /data/out/friend-lists
    spark-submit --py-files linemill.zip linemill/__main__.py run flow_sum_job /data/tables --output /data/out/flow-sum

Traffic, order and word jobs read text files where the folder holds no Parquet
tables.  Jobs that write files take ``--output`` as their output folder.  For the
other jobs ``--output`` stores the result as Parquet; without it a few rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from linemill.plans import file_jobs, friend_jobs, order_jobs, traffic_jobs, word_jobs

JOB_MODULES = (traffic_jobs, order_jobs, word_jobs, friend_jobs, file_jobs)


def available_jobs() -> dict:
    """Public functions of the job modules whose first parameters are the session and an input folder."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "tables_dir"], ["spark", "landing"]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linemill")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder of tables, or of text files for traffic, order and word jobs")
    run.add_argument("--output")
    run.add_argument("--master")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if fn.__doc__ else ""
            print(f"{name:36s} {summary}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2

    from linemill.session import build_session

    spark = build_session(app_name=f"linemill-{args.job}", master=args.master)
    fn = jobs[args.job]
    if "output" in inspect.signature(fn).parameters:
        result = fn(spark, args.tables_dir, output=args.output)
    else:
        result = fn(spark, args.tables_dir)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
    if not args.output:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
