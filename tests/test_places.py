"""Golden cases for splitting reader locations. The locations are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from scrubjay.functions.places import  part_count

# (location, city, region, country)
LOCATIONS = [
    ("nyc, new york, usa", "NYC", "New York", "USA"),
    ("winston-salem, north carolina, usa", "Winston Salem", "North Carolina", "USA"),
    ("porto, n/a, portugal", "Porto", "Unknown", "Portugal"),
    ("london, , uk", "London", "Unknown", "UK"),
    ("paris", "Paris", "Unknown", "Unknown"),
    (None, "Unknown", "Unknown", "Unknown"),
    ("dubai, dubai, u.a.e", "Dubai", "Dubai", "U.A.E"),
    ("soho, london, england, uk", "Soho", "London", "England"),
    ("lyon, n/a,", "Lyon", "N A,", "Unknown"),
    ("oslo, , ,", "Oslo", "Unknown", "Unknown"),
    ("Austin, N/A, USA", "Austin", "N A", "Usa"),
    ("o'fallon, missouri, u.s.a.", "O'fallon", "Missouri", "U.s.a."),
    ("biel/bienne, bern, eu", "Biel Bienne", "Bern", "EU"),
    ("rome,lazio,italy", "Rome,lazio,italy", "Unknown", "Unknown"),
    ("sf, la, dc", "SF", "LA", "DC"),
    ("ny, -, uae", "NY", " ", "UAE"),
]


def _users(spark, locations):
    return spark.createDataFrame([(i, loc) for i, loc in enumerate(locations)], "user_id bigint, location string")


def test_part_count(spark):
    users = _users(spark, ["paris", "lyon, n/a,", ", , ", "rome,lazio,italy", "", None])
    got = [r.n for r in users.select(part_count(F.col("location")).alias("n")).orderBy("user_id").collect()]
    assert got == [1, 2, 3, 1, 1, None]
