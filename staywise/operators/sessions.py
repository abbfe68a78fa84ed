"""Visitor sessions: the table of all visits, and how far each one gets in the booking funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import records as R
from ..sources.store import written
from .events import USER, identified
from .ordering import global_rank

SESSION = [USER, "session"]


def session_funnel(events: DataFrame, steps: DataFrame) -> DataFrame:
    """Sessions that have an event of each funnel step, and sessions that reach the step in order.

    A session reaches a step at its earliest event of that name at or after
    the time it reached the step before.  The times reached are one row per
    session, written between steps, so that a session of any length is
    combined within map tasks and a crowded join is split.
    """
    order = [(r["step_no"], r["event_name"]) for r in steps.orderBy("step_no").collect()]  # one row per step
    params = R.param_entries(R.parse_params(F.col("event_params")))
    parsed = identified(events).filter(F.col("event_name").isin([name for _, name in order])).select(
        USER, "event_name", "event_timestamp", params.alias("_params"))
    rows = written(
        parsed.select(USER, R.cleaned_param(F.col("_params"), "ga_session_id").alias("session"), "event_name", "event_timestamp")
        .filter(F.col("session").isNotNull()),
        "session_steps",
    )
    having = {r["event_name"]: r["count"] for r in rows.select(*SESSION, "event_name").distinct().groupBy("event_name").count().collect()}
    out, reached, before = [], None, None
    for step_no, name in order:
        own = rows.filter(F.col("event_name") == name)
        if reached is not None:
            own = own.join(reached, SESSION).filter(F.col("event_timestamp") >= F.col("reached_at"))
        reached = written(own.groupBy(*SESSION).agg(F.min("event_timestamp").alias("reached_at")), "reached")
        count = reached.count()
        out.append((step_no, name, having.get(name, 0), count, count / before if before else None))
        before = count
    return events.sparkSession.createDataFrame(
        out, "step_no bigint, event_name string, sessions_with_event bigint, sessions_reached bigint, share_of_previous double")


def build_sessions(events: DataFrame) -> DataFrame:
    """One row per visitor and session id: its place among the visitor's sessions, times, landing page and bookings.

    Rows exported twice count once; a digest stands for their parameters, so
    that the long texts are not shuffled.  Rows without a visitor, a session id
    or readable parameters are left out.  Sessions are numbered by a ranking of
    the whole table, as one visitor may own very many of them.
    """
    rows = identified(events).select(
        USER, "event_name", "event_timestamp", F.sha2("event_params", 256).alias("digest"),
        R.param_entries(R.parse_params(F.col("event_params"))).alias("_params"),
    )
    named = {"ga_session_id": "ga_session_id", "page": "page_location", "booking": "transaction_id"}
    rows = rows.select(USER, "event_name", "event_timestamp", "digest", *[R.cleaned_param(F.col("_params"), key).alias(name) for name, key in named.items()])
    once = rows.filter(F.col("ga_session_id").isNotNull()).distinct()
    booked = F.when(F.col("event_name") == "purchase", F.col("booking"))
    landing = F.when(F.col("page").isNotNull(), F.struct("event_timestamp", "page"))
    found = once.groupBy(USER, "ga_session_id").agg(
        F.min("event_timestamp").alias("started"), F.max("event_timestamp").alias("ended"), F.count("*").alias("events"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"), F.min(landing)["page"].alias("landing_page"),
        F.count_distinct(booked).alias("bookings"),
    )
    ranked = written(global_rank(found, [F.col(USER), F.col("started"), F.col("ga_session_id")]), "ranked_sessions")
    first = ranked.groupBy(USER).agg(F.min("rank").alias("first_rank"))
    return ranked.join(first, USER).select(
        USER, "ga_session_id", (F.col("rank") - F.col("first_rank") + 1).alias("session_no"),
        "started", "ended", "events", "page_views", "landing_page", "bookings",
    )
