"""Command line: build the lake or run one job and write its result.

    python -m tastelake build-lake RAW_ROOT LAKE_ROOT [--delivered]
    python -m tastelake run JOB RAW_ROOT OUTPUT [--format parquet|csv|json]
    python -m tastelake ask LAKE_ROOT SQL OUTPUT [--format parquet|csv|json]
    python -m tastelake list

The session comes from ``spark-submit`` or the environment; jobs that need
intermediate files use its ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _job_table():
    from tastelake.plans import answers, drift, jobs, lake
    from tastelake.streaming import jobs as stream_jobs
    from tastelake.streaming import rating_changes
    table = {}
    for module, suffix in ((jobs, ""), (answers, ""), (drift, ""), (lake, "_job"), (stream_jobs, ""), (rating_changes, "")):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or not name.endswith(suffix):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "root"] and all(p.default is not p.empty for p in params[2:]):
                table[name[: len(name) - len(suffix)] if suffix else name] = fn
    return table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tastelake")
    sub = parser.add_subparsers(dest="cmd", required=True)
    b = sub.add_parser("build-lake", help="audit the raw inputs, write the six lake tables, print the report")
    b.add_argument("raw_root")
    b.add_argument("lake_root")
    b.add_argument("--delivered", action="store_true", help="inputs are CSV and JSON lines, not Parquet")
    r = sub.add_parser("run", help="run one job and write its result")
    r.add_argument("job")
    r.add_argument("raw_root")
    r.add_argument("output")
    r.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    q = sub.add_parser("ask", help="answer a SQL query over the written lake tables")
    q.add_argument("lake_root")
    q.add_argument("sql")
    q.add_argument("output")
    q.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        for name, fn in sorted(_job_table().items()):
            print(f"{name:34s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0

    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName("tastelake").getOrCreate()
    if args.cmd == "build-lake":
        from tastelake.plans.inputs import DELIVERED_FORMATS
        from tastelake.plans.lake import build_lake
        report = build_lake(spark, args.raw_root, args.lake_root,
                            formats=DELIVERED_FORMATS if args.delivered else None)
        report.show(truncate=False)
        return 0 if all(row["status"] == "SUCCESS" for row in report.collect()) else 1
    if args.cmd == "ask":
        from tastelake.plans.answers import lake_sql
        lake_sql(spark, args.lake_root, args.sql).write.mode("overwrite").format(args.format).save(args.output)
        return 0
    job = _job_table().get(args.job)
    if job is None:
        print(f"unknown job {args.job!r}; see 'python -m tastelake list'", file=sys.stderr)
        return 2
    job(spark, args.raw_root).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
