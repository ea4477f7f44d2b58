"""Run one job from the command line.

    python -m songline --list
    python -m songline clean_lyrics /data/lyrics                 # show the first rows
    python -m songline top_words_per_artist /data/lyrics --out /data/reports/top_words --format parquet

``data_dir`` is a folder of Parquet tables (raw_lyrics.parquet, the response logs, fetched_pages,
ingest_targets). Jobs that write zones or state use the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from songline.plans import jobs


def available_jobs() -> dict:
    """Public ``(spark, data_dir)`` jobs by name."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m songline", description="Run one songline job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder of Parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format for --out (parquet, json, csv)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"songline-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
