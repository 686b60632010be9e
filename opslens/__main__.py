"""Run one job from the command line.

    python -m opslens <job> <tables_folder> [<output_folder>] [--shared-folder <dir>]
    spark-submit --py-files opslens.zip -m opslens ...   (or any launcher that runs this module)

The job reads ``<tables_folder>/<table>.parquet``. With an output folder the
result is written there as Parquet; without one, the first rows are printed.
Jobs that write intermediate tables use the session's ``spark.checkpoint.dir``;
``--shared-folder`` sets it when the cluster configuration does not (it must
be a folder every executor can reach). ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from opslens import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "base"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m opslens", description="Run one opslens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--shared-folder")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")

    spark = SparkSession.builder.appName(f"opslens-{args.job}").getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        if not args.shared_folder:
            parser.error("no spark.checkpoint.dir is configured; pass --shared-folder")
        spark.sparkContext.setCheckpointDir(args.shared_folder)
    result: DataFrame = getattr(jobs, args.job)(spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
