"""How many of many time spans run at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hourly_peaks(spans: DataFrame, start: str, end: str, first: Column, after: Column) -> DataFrame:
    """For every hour from ``first`` up to ``after``: ``hour``, ``started``, ``peak`` and ``peak_at``.

    A span runs from ``start`` up to ``end``, which isn't part of it. ``started`` counts the spans that
    start in the hour, ``peak`` is the largest number that run at any one moment of it, and ``peak_at`` the
    first such moment. Spans that start outside the range, or lack an end, are left out.

    Starts and ends are summed for each moment. Minutes are then counted through on their own, each from
    the number that was running when it began, so only one row for each minute is ever put in one order.
    """
    spans = spans.filter((F.col(start) >= first) & (F.col(start) < after) & (F.col(end) > F.col(start)))

    def change(moment: str, by: int, started: int) -> Column:
        return F.struct(F.col(moment).alias("moment"), F.lit(by).alias("change"), F.lit(started).alias("started"))

    changes = spans.select(F.inline(F.array(change(start, 1, 1), change(end, -1, 0)))).filter(F.col("moment") < after)
    minutes = spans.sparkSession.range(1).select(
        F.explode(F.sequence(first, after - F.expr("interval 1 minute"), F.expr("interval 1 minute"))).alias("moment"),
        F.lit(0).alias("change"), F.lit(0).alias("started"),
    )
    moments = changes.union(minutes).groupBy("moment").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    moments = moments.withColumn("minute", F.date_trunc("minute", "moment").cast("timestamp_ntz"))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("minute").agg(F.sum("change").alias("change")).select(
        "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    running = F.col("carried") + F.sum("change").over(Window.partitionBy("minute").orderBy("moment"))
    hour = F.date_trunc("hour", "minute").cast("timestamp_ntz").alias("hour")
    levels = moments.join(carried, "minute").select(hour, "moment", "started", running.alias("running"))
    by_level = levels.groupBy("hour", "running").agg(F.sum("started").alias("started"), F.min("moment").alias("moment"))
    return by_level.groupBy("hour").agg(
        F.sum("started").alias("started"), F.max("running").alias("peak"), F.max_by("moment", "running").alias("peak_at"))
