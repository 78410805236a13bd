"""Start one of the streaming jobs from the command line.

Usage::

    spark-submit --py-files scrubjay.zip scrubjay/streaming/run.py JOB SOURCE TARGET CHECKPOINT
        [--processing-time "1 minute"] [--max-files N] [--schema-from TABLE]

JOB is ``books``, ``users``, ``trips`` (enriched fare trips), ``trip-months`` (running
counts per pickup month) or ``landing`` (raw CSV files into raw-zone tables; SOURCE is
then a comma-separated list of ``name=folder`` pairs, TARGET the raw root and CHECKPOINT
the root of the per-dataset checkpoints). Trip streams take their schema from an existing Parquet table
or file named by ``--schema-from``. Without ``--processing-time`` the stream processes
everything that has landed and stops; with it, the stream keeps running.
"""

from __future__ import annotations

import argparse

from scrubjay.streaming.files import (
    books_stream_clean,
    raw_stream_landing,
    start_raw_landing,
    users_stream_locations,
)
from scrubjay.streaming.trips import stream_fare_enrich, stream_month_counts


def main(argv: list[str] | None = None) -> None:
    from scrubjay.session import add_storage_arguments, job_session

    parser = argparse.ArgumentParser(description="Run a scrubjay stream.")
    parser.add_argument("job", choices=("books", "users", "trips", "trip-months", "landing"))
    parser.add_argument("source")
    parser.add_argument("target")
    parser.add_argument("checkpoint")
    parser.add_argument("--processing-time")
    parser.add_argument("--max-files", type=int)
    parser.add_argument("--schema-from", help="Parquet table whose schema the trip files share")
    add_storage_arguments(parser)
    args = parser.parse_args(argv)
    spark = job_session(f"stream-{args.job}", args)
    common = {"max_files": args.max_files, "processing_time": args.processing_time}
    if args.job == "landing":
        sources = dict(item.split("=", 1) for item in args.source.split(","))
        if args.processing_time is None:
            raw_stream_landing(spark, sources, args.target, args.checkpoint, args.max_files).show()
            return
        running = start_raw_landing(spark, sources, args.target, args.checkpoint, **common)
        spark.streams.awaitAnyTermination()
        for query in running.values():
            query.stop()
        return
    if args.job == "books":
        query = books_stream_clean(spark, args.source, args.target, args.checkpoint, **common)
    elif args.job == "users":
        query = users_stream_locations(spark, args.source, args.target, args.checkpoint, **common)
    else:
        if not args.schema_from:
            parser.error("trip streams need --schema-from")
        schema = spark.read.parquet(args.schema_from).schema
        start = stream_fare_enrich if args.job == "trips" else stream_month_counts
        query = start(spark, args.source, args.target, args.checkpoint, schema, **common)
    if args.processing_time:
        query.awaitTermination()


if __name__ == "__main__":
    main()
