"""The trip check, expected fares and trips under way, on trips made up for the tests and on the test tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from scrubjay.operators.overlaps import hourly_peaks
from scrubjay.plans import trip_checks
from scrubjay.plans.fares import expect_fares
from scrubjay.reports import trips as reports
from tests.helpers import assert_same_rows

TRIP = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, RatecodeID long, fare_amount double"


def at(day, hour=12, minute=0, month=1):
    return dt.datetime(2024, month, day, hour, minute)


def test_every_trip_is_kept_once_or_set_aside_with_its_first_fault(spark, tmp_path):
    kept = (at(1), at(1, 13), -0.0, None, 9.5)
    rows = [
        *[kept] * 4,
        (at(2), at(2, 13), float("nan"), None, 0.0), (at(2), at(2, 13), float("nan"), None, 0.0),
        (None, at(1), 1.0, 1, -1.0), (at(1, month=2), at(1), 1.0, 1, 5.0), (at(3), at(3), 1.0, 1, 5.0), (at(3), None, 1.0, 1, None),
        (at(4), at(5), 1.0, 1, None), (at(4), at(5), 1.0, 1, float("nan")), (at(4), at(5), 1.0, 1, float("-inf")), (at(4), at(5), 1.0, 1, -5.0),
    ]
    spark.createDataFrame(rows, TRIP).write.parquet(str(tmp_path / "trips"))
    for _ in range(2):  # a rerun leaves one copy
        trip_checks.main([str(tmp_path / name) for name in ("trips", "clean", "aside")])
    clean, aside = (spark.read.parquet(str(tmp_path / name)) for name in ("clean", "aside"))
    assert sorted(map(str, clean.collect())) == sorted(map(str, spark.createDataFrame([rows[0], rows[4]], TRIP).collect()))
    reasons = {r.reason: r["count"] for r in aside.groupBy("reason").count().collect()}
    assert reasons == {"repeat": 4, "no_pickup": 1, "other_month": 1, "bad_times": 2, "no_fare": 3, "refund": 1}


def test_many_copies_of_one_trip_are_set_aside_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(trip_checks, "COPIES", 7)
    for copies in (1, 2, 7, 8, 9, 50):
        rows = spark.createDataFrame([(at(1), at(2), 1.0, 1, 5.0)] * copies, TRIP)
        assert trip_checks.further_copies(trip_checks.count_copies(rows)).count() == copies - 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["trips_clean", "trips_under_way"])
def test_reports_match_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(reports, name)(spark, tables_dir), tables_dir, getattr(reports, f"{name.upper()}_SQL"))


def test_peaks_equal_a_count_of_every_moment(spark):
    draw = np.random.default_rng(4)
    starts = [at(1, 0) + dt.timedelta(seconds=int(s)) for s in draw.integers(0, 5 * 3600, 200)]
    spans = [(s, s + dt.timedelta(seconds=int(n))) for s, n in zip(starts, draw.integers(1, 4000, 200))] + [(at(1, 1), at(1, 2))] * 3
    df = spark.createDataFrame(spans, "a timestamp_ntz, b timestamp_ntz")
    first, after = (F.lit(at(1, h)).cast("timestamp_ntz") for h in (0, 8))
    got = {r.hour: (r.started, r.peak, r.peak_at) for r in hourly_peaks(df, "a", "b", first, after).collect()}
    moments = sorted({m for span in spans for m in span} | {at(1, h) for h in range(8)})
    running = {m: sum(a <= m < b for a, b in spans) for m in moments}
    for hour in range(8):
        mine = [m for m in moments if m.hour == hour]
        peak = max(running[m] for m in mine)
        assert got.pop(at(1, hour)) == (sum(a.hour == hour for a, _ in spans), peak, next(m for m in mine if running[m] == peak))
    assert not got
    assert [r.peak for r in hourly_peaks(df.limit(0), "a", "b", first, after).collect()] == [0] * 8


def test_fares_are_learned_from_other_days_only(spark):
    draw = np.random.default_rng(5)
    rows = [(at(1 + i % 4), at(1 + i % 4, 12, int(m)), float(d), 1 + i % 2, 70.0 if i % 2 else 3 + 2.8 * float(d) + 0.7 * int(m))
            for i, (m, d) in enumerate(zip(draw.integers(1, 60, 400), draw.integers(0, 2000, 400) / 100))]
    odd = [(at(2), at(2, 13), None, None, 5.0), (at(2), at(2, 13), float("nan"), 99, 5.0), (at(2), at(2, 13), -1e9, 5, 5.0)]
    trips = spark.createDataFrame(rows + odd, TRIP)
    first = {tuple(r)[:4]: r for r in expect_fares(trips).collect()}
    assert all(abs(r.expected_fare - r.fare_amount) < 0.05 for r in first.values() if r.RatecodeID in (1, 2))
    assert all(np.isfinite(r.expected_fare) for r in first.values())
    second_day = F.to_date("tpep_pickup_datetime") == F.lit(dt.date(2024, 1, 2))
    changed = expect_fares(trips.withColumn("fare_amount", F.when(second_day, 400.0).otherwise(F.col("fare_amount")))).filter(second_day)
    assert {r.expected_fare for r in changed.collect()} == {r.expected_fare for r in first.values() if r[0].day == 2}
    assert {r.expected_fare for r in expect_fares(trips.filter(second_day)).collect()} == {None}
    assert expect_fares(trips.limit(0)).count() == 0


def test_expected_fares_are_far_closer_than_the_median(spark, sf001):
    fares = reports.trips_fare_expected(spark, sf001)
    assert fares.count() == reports.trips_clean(spark, sf001).count()
    median = fares.agg(F.median("fare_amount")).first()[0]
    error, spread = fares.agg(F.avg(F.abs(F.col("expected_fare") - F.col("fare_amount"))), F.avg(F.abs(median - F.col("fare_amount")))).first()
    assert error <= spread / 4
