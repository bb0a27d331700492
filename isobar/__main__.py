"""Run one named job: ``python -m isobar JOB DATA_DIR [--at FOLDER] [--show N | --out PATH]``.

``DATA_DIR`` holds the recorded tables (``weather_messages.parquet`` and the
others). Without ``--out`` the first rows are printed; with it the result is
written as Parquet, replacing what was there. A job that keeps tables, summaries
or checkpoints puts them below ``--at``; run again with the same folder, a stream
continues where it stopped and a summary is replaced.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from isobar.plans import JOBS
from isobar.session import use_utc


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="isobar", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    parser.add_argument("--at", help="folder for what the job keeps between runs (default: a new one each run)")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    if args.at and "at" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps nothing between runs")

    spark = SparkSession.builder.appName(f"isobar-{args.job}").getOrCreate()
    use_utc(spark)
    result = job(spark, args.data_dir, **({"at": args.at} if args.at else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
