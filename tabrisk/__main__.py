"""Run one job: ``python -m tabrisk JOB DATA_DIR [--output FOLDER]``.

The result is printed, or written as Parquet to a new folder.  A job that fails
ends the process with a failure status.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tabrisk.jobs import JOBS


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tabrisk", description="Run one job.")
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help="name of the job")
    parser.add_argument("data_dir", metavar="DATA_DIR", help="folder of the Parquet tables")
    parser.add_argument("--output", help="new folder for the result")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"tabrisk {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
