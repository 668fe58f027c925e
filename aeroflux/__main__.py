"""Command line: run a job with spark-submit or ``python -m aeroflux``.

    spark-submit --py-files aeroflux.zip aeroflux/__main__.py batch \
        --flights '/data/flights/*.csv' --airports /data/airports.csv.gz \
        --polygons /data/zone_polygons --output /data/out/flights
    python -m aeroflux feed --data-dir /data/tables --output /data/out/feed
    python -m aeroflux stream --source /data/messages --output /data/out/delays
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from aeroflux.operators.feed import DEFAULT_SEED, FEED_END, FEED_START


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="aeroflux")
    sub = p.add_subparsers(dest="job", required=True)
    b = sub.add_parser("batch", help="raw flight CSV files to the event table")
    b.add_argument("--flights", required=True, help="flight CSV files (path or glob)")
    b.add_argument("--airports", required=True, help="airport CSV files, plain or gzip")
    b.add_argument("--polygons", required=True, help="Parquet table of zone polygons")
    b.add_argument("--output", required=True)
    f = sub.add_parser("feed", help="time slice of the event table to per-topic feeds")
    f.add_argument("--data-dir", required=True, help="folder holding flight_events.parquet")
    f.add_argument("--start", default=FEED_START)
    f.add_argument("--end", default=FEED_END)
    f.add_argument("--seed", type=int, default=DEFAULT_SEED)
    f.add_argument("--output", required=True)
    s = sub.add_parser("stream", help="broker messages to windowed delay statistics")
    s.add_argument("--source", required=True, help="folder the message files land in")
    s.add_argument("--output", required=True, help="holds stats/, rejects/ and checkpoint/")
    s.add_argument("--available-now", action="store_true",
                   help="process what is there and stop (resumable backfill)")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"aeroflux-{args.job}").getOrCreate()
    if args.job == "batch":
        from aeroflux.plans.batch_job import batch_job_from_files

        batch_job_from_files(spark, args.flights, args.airports, args.polygons, args.output)
    elif args.job == "feed":
        from aeroflux.plans.event_jobs import event_feed_job

        event_feed_job(spark, args.data_dir, args.start, args.end, args.seed, output=args.output)
    else:
        from aeroflux.streaming.delay_job import start_delay_job

        queries = start_delay_job(spark, args.source, f"{args.output}/stats",
                                  f"{args.output}/rejects", f"{args.output}/checkpoint",
                                  available_now=args.available_now)
        for q in queries:
            q.awaitTermination()


if __name__ == "__main__":
    main()
