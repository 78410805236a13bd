"""The trip job over trip files as they arrive: enriched fare trips, and running counts
of fare trips per pickup month."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scrubjay.plans.trips import MIN_FARE, fare_trips, month_counts
from scrubjay.sources.parquet import scan_parquet, sink_parquet
from scrubjay.streaming.common import append_files, batch_options, finish, with_trigger


def parquet_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                   max_files: int | None = None) -> DataFrame:
    """New Parquet files in ``source_dir``, ``max_files`` per batch."""
    return spark.readStream.schema(schema).options(**batch_options(max_files)).parquet(source_dir)


def stream_fare_enrich(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                       schema: T.StructType, min_fare: float = MIN_FARE,
                       max_files: int | None = None,
                       processing_time: str | None = None):
    """Append fare trips with pickup year and month to ``target`` as trips arrive.

    The filter and the date parts look at one row at a time, so no watermark is needed and
    rows dated before earlier ones are never dropped.
    """
    trips = parquet_stream(spark, source_dir, schema, max_files)
    return append_files(fare_trips(trips, min_fare), target, checkpoint, processing_time=processing_time,
                        name="trips_fare_enrich")


# State partitions of the month counts: the state holds one row per pickup month, so a
# few partitions suffice whatever the input rate, and each micro-batch commits every one.
MONTH_STATE_PARTITIONS = 8


def _stream_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """A sibling session with the caller's settings and its own shuffle partition count.

    A stateful stream keeps the shuffle partition count it starts with for its whole life
    (it is stored in the checkpoint); a sibling session sets it without touching the
    caller's session.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return session


def _located(spark: SparkSession, path: str):
    """A path and its file system, on whatever store."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_month_counts(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete table that :func:`stream_month_counts` wrote under ``target``."""
    pattern, files = _located(spark, f"{target.rstrip('/')}/*/_SUCCESS")
    finished = sorted(marker.getPath().getParent().toString() for marker in files.globStatus(pattern) or [])
    if not finished:
        raise FileNotFoundError(f"no finished month counts under {target}")
    return scan_parquet(spark, finished[-1])


def stream_month_counts(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                        schema: T.StructType, min_fare: float = MIN_FARE,
                        max_files: int | None = None,
                        processing_time: str | None = None,
                        state_partitions: int = MONTH_STATE_PARTITIONS):
    """Keep ``target`` holding the current count of fare trips per pickup (year, month).

    The counts live in the stream's state store, one row per (year, month) seen, so state
    stays tiny however many trips arrive. There is no watermark: a trip dated in an old
    month is added to that month whenever it arrives. Each batch writes the complete counts to
    a folder of its own under ``target``, and :func:`current_month_counts` reads the newest
    finished one, so readers never see a table that is being written. Of the folders that this
    run wrote, the last two stay.
    """
    session = _stream_session(spark, state_partitions)
    counts = month_counts(fare_trips(parquet_stream(session, source_dir, schema, max_files), min_fare))

    written: list[str] = []

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        written.append(f"{target.rstrip('/')}/{time.time_ns():020d}")
        sink_parquet(batch, written[-1])
        if len(written) > 2:
            old, files = _located(spark, written.pop(0))
            files.delete(old, True)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .queryName("trips_month_counts")
        .foreachBatch(write_counts)
    )
    return finish(with_trigger(writer, processing_time).start(), processing_time)
