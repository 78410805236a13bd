"""Output layouts shared by the jobs: single-file folders and named result folders.

Every writer here uses Spark's overwrite mode, so rerunning a job (after it finished or after
it stopped partway) replaces the earlier output instead of adding a second copy. A stopped
write leaves only uncommitted temporary files, which readers ignore and the rerun replaces.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from scrubjay.session import run_dir
from scrubjay.sources.csv import csv_quoted_writer, sink_csv_exact
from scrubjay.sources.parquet import scan_parquet, sink_parquet


def write_counted(df: DataFrame, writer: Callable[[DataFrame], None]) -> int:
    """Write ``df`` with ``writer`` and return the number of rows written.

    The rows are counted by an observation on the write itself, so no second pass reads
    the output back. Its updates come from the write's own tasks and count each
    successful task once, also when tasks are retried.
    """
    observation = Observation()
    writer(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return observation.get["rows"]


def sink_single_file(df: DataFrame, path: str, fmt: str = "csv", trim: bool = False,
                     options: dict[str, str] | None = None) -> None:
    """Write a folder that holds exactly one data file, for tools that expect one file.

    All tasks first write the rows to a work folder, as Parquet. One writer task then reads them from
    there: columns stored together take a fraction of the space of shuffled rows. A large table
    written this way is still bounded by one task's throughput. CSV is written in the quoted
    dialect, untrimmed, so values round-trip.
    """
    work = run_dir(df.sparkSession, "single-file")
    sink_parquet(df, work, {"compression": "zstd"})
    single = scan_parquet(df.sparkSession, work).coalesce(1)
    if fmt == "csv":
        csv_quoted_writer(single, trim=trim).options(**(options or {})).csv(path)
    else:
        single.write.mode("overwrite").format(fmt).options(**(options or {})).save(path)


def sink_named_outputs(
    frames: Mapping[str, DataFrame],
    root: str,
    writer: Callable[[DataFrame, str], None] = sink_csv_exact,
) -> dict[str, int]:
    """Write each result to its own named folder under ``root``; return name -> rows written."""
    written = {}
    for name, frame in frames.items():
        folder = f"{root.rstrip('/')}/{name}"
        written[name] = write_counted(frame, lambda df, folder=folder: writer(df, folder))
    return written
