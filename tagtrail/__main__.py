"""Run one job over a data folder from the command line.

    python -m tagtrail delayed_lost_rate /data/baggage --show 20
    python -m tagtrail refresh_bag_state /data/baggage --out /data/out/bags --master local[8]
    python -m tagtrail dashboard_refresh /data/baggage --arg selection=QHB

Jobs that write (table refreshes, quarantines, streams) write under
``spark.checkpoint.dir``; pass ``--conf spark.checkpoint.dir=/shared/path``
on a cluster.
"""

from __future__ import annotations

import argparse

from tagtrail.plans import airport_load, bags, dashboard, publishing, streams
from tagtrail.session import build_session

JOB_MODULES = (dashboard, bags, airport_load, publishing, streams)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tagtrail", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="a job of tagtrail.plans, e.g. delayed_lost_rate")
    parser.add_argument("data_dir", help="folder holding scan_messages.parquet, bag_state.parquet, ...")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    parser.add_argument("--arg", action="append", default=[], help="keyword argument of the job, key=value")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, **conf)
    result = job(spark, args.data_dir, **dict(item.split("=", 1) for item in args.arg))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
