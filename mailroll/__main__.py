"""Command line: run one job over an input folder.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/mailroll \\
                 --conf mailroll.as_of="2026-11-30 12:00:00" \\
                 mailroll/__main__.py campaign_report_refresh hdfs:///landing/campaigns

or ``python -m mailroll JOB FOLDER`` with a local session.  Jobs that keep a
stored table write it themselves; for other jobs ``--output PATH`` writes the
result as Parquet to a new folder (an existing folder is never overwritten).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession


def job_names() -> list[str]:
    from mailroll import jobs

    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> int:
    from mailroll import jobs
    from mailroll.session import configure

    parser = argparse.ArgumentParser(prog="mailroll", description="Run one mailroll job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"mailroll-{args.job}").getOrCreate())
    result: DataFrame = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        print(f"{args.job}: wrote {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")
    if args.job == "refresh_run_log" and not result.where("event = 'error'").isEmpty():
        print("refresh_run_log: the refresh failed, see the log", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
