"""Run one job from the command line.

    python -m tripmart refresh_layers /data/landing
    python -m tripmart score_fare_requests /data/landing --show 50

The job is looked up by name in the plan and streaming modules; it runs in
the Spark session that ``spark-submit`` or the environment provides, and its
result is shown (``--show``) or written to a path (``--out``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripmart.plans import demand_jobs, landing_jobs, layers, pricing_jobs, training_jobs
from tripmart.streaming import jobs as streams

MODULES = (layers, landing_jobs, pricing_jobs, demand_jobs, training_jobs, streams)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tripmart", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, e.g. refresh_layers")
    parser.add_argument("data_dir", help="folder holding the landing tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of printing")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"tripmart {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
