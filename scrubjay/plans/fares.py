"""The fares job: what a trip like each one usually costs, so that odd fares stand out.

For every rate code a line is fitted through fare, distance and time. A trip's own pickup day is left
out of its line: the sums behind a fit are kept by day, as whole numbers, so one day can be
taken off exactly. A day of wrong fares therefore can't make itself look right.

Usage::

    spark-submit --py-files scrubjay.zip scrubjay/plans/fares.py SOURCE TARGET [--month 2024-01]
"""

from __future__ import annotations

import argparse
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.plans.trip_checks import DROPOFF, FARE, MONTH, PICKUP, sound_trips
from scrubjay.session import run_dir
from scrubjay.sources.parquet import scan_parquet, sink_parquet
from scrubjay.sources.publish import staged_outputs

#: Values beyond these count as these: meters report absurd distances, and few trips cost more.
MAX_MILES, MAX_SECONDS, MAX_FARE = 50, 3 * 3600, 500
#: A rate code with fewer trips on the other days uses the line of all trips.
MIN_TRIPS = 30

#: What a line is fitted on: a constant, hundredths of a mile, seconds; and the fare in cents.
_INPUTS = ("one", "miles", "seconds")
_SUMS = [(a, b) for i, a in enumerate(_INPUTS) for b in (*_INPUTS[i:], "cents")]


def _measured(trips: DataFrame) -> DataFrame:
    """``trips`` with the whole numbers that a line is fitted on, its rate group and its day."""

    def whole(value, largest: int, scale: int = 1):
        return F.round(F.greatest(F.lit(0), F.least(F.coalesce(value, F.lit(0)), F.lit(largest))) * scale).cast("decimal(10,0)")

    code = F.col("RatecodeID")
    return trips.withColumns({
        "one": F.lit(1).cast("decimal(10,0)"),
        "miles": whole(F.col("trip_distance"), MAX_MILES, 100),
        "seconds": whole(F.timestamp_diff("SECOND", PICKUP, DROPOFF), MAX_SECONDS),
        "cents": whole(F.col(FARE), MAX_FARE, 100),
        "rate": F.when(code.between(1, 6), code).otherwise(0).cast("int"),  # the codes of the meters; others are unknown
        "day": F.to_date(PICKUP),
    })


def _line(sums: dict[tuple[str, str], int]) -> list[float]:
    """Least squares from sums of products."""
    scale = {"one": 1.0, "miles": 100.0, "seconds": 60.0}
    of = lambda a, b: sums[(a, b) if (a, b) in sums else (b, a)]
    left = np.array([[of(a, b) / scale[a] / scale[b] for b in _INPUTS] for a in _INPUTS])
    right = np.array([of(a, "cents") / scale[a] for a in _INPUTS])
    return [float(x / scale[a]) for a, x in zip(_INPUTS, np.linalg.lstsq(left, right, rcond=1e-12)[0])]


def fare_lines(measured: DataFrame) -> list[tuple]:
    """``(rate, day, one, miles, seconds)`` for each rate group and day, learned from the other days.

    One row of sums for each of seven rate groups and each day reaches the Spark driver.
    """
    totals = [F.sum(F.col(a) * F.col(b)).alias(f"{a} {b}") for a, b in _SUMS]
    found = {(r["rate"], r["day"]): {s: int(r[" ".join(s)]) for s in _SUMS} for r in measured.groupBy("rate", "day").agg(*totals).collect()}
    of_rate, of_day, of_all = (defaultdict(lambda: dict.fromkeys(_SUMS, 0)) for _ in range(3))
    for (rate, day), sums in found.items():
        for group in (of_rate[rate], of_day[day], of_all[None]):
            for name, value in sums.items():
                group[name] += value
    lines = []
    for (rate, day), sums in found.items():
        others = {name: of_rate[rate][name] - value for name, value in sums.items()}
        if others["one", "one"] < MIN_TRIPS:
            others = {name: value - of_day[day][name] for name, value in of_all[None].items()}
        lines.append((rate, day, *(_line(others) if others["one", "one"] else [None] * 3)))
    return lines


def expect_fares(trips: DataFrame) -> DataFrame:
    """``trips`` with ``expected_fare`` in dollars, from distance, times and rate code.

    It is NULL if all trips have one pickup day. A missing or negative distance counts as 0.
    """
    measured = _measured(trips)
    lines = trips.sparkSession.createDataFrame(fare_lines(measured), "rate int, day date, base double, mile double, second double")
    fare = F.col("base") + F.col("mile") * F.col("miles").cast("double") + F.col("second") * F.col("seconds").cast("double")
    return measured.join(F.broadcast(lines), ["rate", "day"], "left").select(*trips.columns, (F.round(fare) / 100).alias("expected_fare"))


def fares_job(spark: SparkSession, source: str, target: str, month: str = MONTH) -> DataFrame:
    """Write the sound trips of a month with their expected fares to ``target``, replacing earlier output."""
    work = run_dir(spark, "fare-trips")
    sink_parquet(sound_trips(scan_parquet(spark, source), month).drop("copies"), work)
    with staged_outputs(spark) as stage:
        sink_parquet(expect_fares(scan_parquet(spark, work)), stage(target))
    return scan_parquet(spark, target)


def main(argv: list[str] | None = None) -> None:
    from scrubjay.session import add_storage_arguments, job_session

    parser = argparse.ArgumentParser(description="Add the fare that a trip like each one usually costs.")
    parser.add_argument("source")
    parser.add_argument("target")
    parser.add_argument("--month", default=MONTH, help="the month that the file is for, as 2024-01")
    add_storage_arguments(parser)
    args = parser.parse_args(argv)
    fares_job(job_session("fares", args), args.source, args.target, args.month)


if __name__ == "__main__":
    main()
