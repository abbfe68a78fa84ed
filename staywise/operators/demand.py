"""Booked stays per hotel and coming day, and those still to be expected.

A day's final number of stays is the number already booked plus the *pick-up*:
the stays that are usually booked in the time that is left until that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from .events import events_before

#: Past stay days from which the pick-up is learned: whole weeks, so that all weekdays weigh the same.
LEARNED_DAYS = 56


def covered_positions(intervals: DataFrame, group: str, length: int) -> DataFrame:
    """How many of the ``intervals`` (``low`` to ``high``, both included) cover each position from 0 to ``length - 1``.

    Every ``group`` has all positions.  Only where intervals begin and end is
    counted, so rows do not multiply with an interval's length.
    """
    low, high = F.greatest("low", F.lit(0)), F.least("high", F.lit(length - 1))
    inside = F.coalesce((F.col("low") <= F.col("high")) & (low <= high), F.lit(False))
    ends = F.when(inside, F.array(F.struct(low.alias("position"), F.lit(1).alias("change")),
                                  F.struct((high + 1).alias("position"), F.lit(-1).alias("change"))))
    every = F.transform(F.sequence(F.lit(0), F.lit(length - 1)), lambda at: F.struct(at.alias("position"), F.lit(0).alias("change")))
    changes = intervals.select(group, F.explode(ends).alias("x")).unionByName(intervals.select(group).distinct().select(group, F.explode(every).alias("x")))
    summed = changes.groupBy(group, "x.position").agg(F.sum("x.change").alias("change")).filter(F.col("position") < length)
    so_far = Window.partitionBy(group).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return summed.select(group, "position", F.sum("change").over(so_far).alias("covering"))


def stays_on_days(stays: DataFrame, start: dt.date, days: int) -> DataFrame:
    """``hotel_name, position, covering``: stays on each of ``days`` days from ``start``, check-out day included."""
    intervals = stays.select("hotel_name", *[F.datediff(c, F.lit(start)).alias(name) for c, name in (("check_in", "low"), ("check_out", "high"))])
    return covered_positions(intervals, "hotel_name", days)


def forecast_stays(stays: DataFrame, run_date: dt.date, days: int = 60, learned_days: int = LEARNED_DAYS) -> DataFrame:
    """Stays booked before ``run_date`` for each hotel and coming day, and the number expected in the end.

    ``stays`` has ``hotel_name, check_in, check_out, event_timestamp``; later
    bookings are left out.  A day that is ``d`` days away is expected to gain as
    many stays as the hotel's last ``learned_days`` days gained on average from
    ``d`` days before on.
    """
    known = events_before(stays, run_date).filter("hotel_name IS NOT NULL")
    booked_on = C.utc_day(F.col("event_timestamp"))
    first, last = F.lit(run_date - dt.timedelta(days=learned_days)), F.lit(run_date - dt.timedelta(days=1))
    ordered = F.col("check_in") <= F.col("check_out")
    leads = known.select(
        "hotel_name", F.when(ordered, F.datediff(F.greatest("check_in", first), booked_on)).alias("low"),
        F.when(ordered, F.datediff(F.least("check_out", last), booked_on)).alias("high"))
    so_far = Window.partitionBy("hotel_name").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    pick_up = covered_positions(leads, "hotel_name", days).select(
        "hotel_name", "position", (F.sum("covering").over(so_far) / learned_days).alias("pick_up"))
    return stays_on_days(known, run_date, days).join(pick_up, ["hotel_name", "position"]).select(
        "hotel_name", F.date_add(F.lit(run_date), F.col("position")).alias("day"), F.col("covering").alias("booked_stays"),
        (F.col("covering") + F.col("pick_up")).alias("expected_stays"))


def forecast_errors(stays: DataFrame, run_date: dt.date, days: int = 60) -> DataFrame:
    """Mean absolute error of the forecast made ``days`` days before ``run_date``, and of the stays booked by then."""
    start = run_date - dt.timedelta(days=days)
    came = stays_on_days(events_before(stays, run_date), start, days).select(
        "hotel_name", F.date_add(F.lit(start), F.col("position")).alias("day"), "covering")
    both = forecast_stays(stays, start, days).join(came, ["hotel_name", "day"])
    return both.agg(F.avg(F.abs(F.col("expected_stays") - F.col("covering"))).alias("forecast_error"),
                    F.avg(F.abs(F.col("booked_stays") - F.col("covering"))).alias("booked_error"))
