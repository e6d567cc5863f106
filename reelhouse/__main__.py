"""Run one job from the command line.

    python -m reelhouse analyses.top_episodes_tsv /data/snapshots/2026-03-31 --out /data/top_episodes
    spark-submit --py-files reelhouse.zip reelhouse/__main__.py ingest.refresh_catalogue_job /data/snap --show 7

JOB names a function under ``reelhouse.plans`` or ``reelhouse.streaming`` that
takes a SparkSession and a snapshot folder and returns a DataFrame. The
result is written as Parquet to ``--out`` (replacing what is there), or its
first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module_name, _, function = job.rpartition(".")
    if not module_name or not function:
        raise SystemExit(f"job must look like module.function, got {job!r}")
    for package in ("reelhouse.plans", "reelhouse.streaming"):
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, function):
            return getattr(module, function)
    raise SystemExit(f"no job {job!r} in reelhouse.plans or reelhouse.streaming")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelhouse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function, for example analyses.performer_ratings_tsv")
    parser.add_argument("snapshot", help="folder holding the raw catalogue tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    run = resolve(args.job)
    spark = SparkSession.builder.appName(f"reelhouse {args.job}").getOrCreate()
    result = run(spark, args.snapshot)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
