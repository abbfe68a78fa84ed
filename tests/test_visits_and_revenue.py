"""Visits, marketing sources, stay revenue, visitor snapshots and event days, against SQL and on small rows."""

import datetime as dt
import json
import os

import pytest
from conftest import assert_same_bag, data_dir
from pyspark.sql import functions as F

from staywise import schemas
from staywise.operators import attribution, visit_sql
from staywise.operators.bookings import build_purchases
from staywise.plans import analytics, etl, modeling
from staywise.sources import archive
from staywise.sources.export import open_export
from staywise.sources.store import scratch_store

FOLDERS = [f for f in ("sf0.001", "sf0.01", "odd") if os.path.isdir(data_dir(f))]
CASES = [
    (etl.build_sessions, visit_sql.SESSIONS_SQL),
    (etl.compact_events, visit_sql.EVENT_DAYS_SQL),
    (analytics.attribute_bookings, visit_sql.BOOKING_SOURCES_SQL),
    (analytics.revenue_by_stay_month, visit_sql.STAY_REVENUE_SQL),
    (modeling.forecast_dataset, visit_sql.VISITOR_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_bag(job(spark, data_dir(folder)), sql, data_dir(folder))


def visit(visitor, name, hour, **params):
    """An event made up for the test, with text parameters."""
    entries = [{"v": {"f": [{"v": key}, {"v": {"f": [{"v": value}]}}]}} for key, value in params.items()]
    return visitor, name, json.dumps({"v": entries}), hour * attribution.HOUR


def test_booking_is_credited_to_the_last_touch_before_it(spark):
    rows = [
        visit("a", "page_view", 1, page_location="https://h.example/?utm_source=News&x=1"),
        visit("a", "page_view", 5, page_location="https://h.example/?utm_source="),
        visit("a", "purchase", 90, transaction_id="1", value="10"),
        visit("a", "purchase", 95, transaction_id="1", value="12.5"),
        visit("a", "page_view", 92, page_location="https://h.example/?utm_source=late"),
        visit("b", "page_view", 7, page_location="https://h.example/?utm_source=y#top"),
        visit("b", "purchase", 7, transaction_id="1", value="NaN", page_location="https://h.example/?utm_source=x"),
        visit("c", "purchase", 3, transaction_id="1", value="-2"),
        visit(None, "purchase", 3, transaction_id="9", value="5"),
    ]
    events = spark.createDataFrame(rows + rows[:3], schemas.SESSION_EVENTS)
    found = {tuple(r) for r in attribution.attribute_bookings(events).collect()}
    assert found == {("news", 1, 12.5), ("x", 1, 0.0), ("(direct)", 1, -2.0)}
    assert attribution.attribute_bookings(events.limit(0)).count() == 0


def test_no_price_is_lost_between_months_and_rows_set_apart(spark):
    store = scratch_store(spark, "revenue_test")
    report = analytics.revenue_by_stay_month(spark, data_dir("sf0.01"), store.root)
    apart = store.latest().read("set_apart").filter("event_name = 'purchase'").groupBy().sum("price").first()[0] or 0
    ex = open_export(spark, data_dir("sf0.01"))
    whole = build_purchases(ex.events.distinct(), ex.hotel_hosts).groupBy().sum("price").first()[0]
    assert report.groupBy().sum("revenue").first()[0] + apart == pytest.approx(whole)


def test_event_days_are_replaced_and_read_alone(spark):
    store = scratch_store(spark, "event_days_test")
    events = open_export(spark, data_dir("sf0.001")).events
    always = dt.date(1970, 1, 1), dt.date(2100, 1, 1)
    days = {r["event_day"]: r["rows_written"] for r in archive.write_days(events.unionByName(events), store, rows_per_file=50).collect()}
    day = max(days, key=days.get)
    one = archive.read_days(store, day, day)
    assert one.count() == days[day]
    assert "PartitionFilters: [isnotnull(event_day" in one._jdf.queryExecution().toString()
    whole = archive.read_days(store, *always)
    assert whole.exceptAll(events.distinct()).count() == 0 and whole.count() == events.distinct().count()
    assert archive.write_days(whole, store).filter("rows_in <> rows_written").count() == 0
    assert archive.read_days(store, *always).count() == whole.count()


def test_more_events_make_more_tasks_not_larger_ones(spark):
    store = scratch_store(spark, "event_days_test")
    events = open_export(spark, data_dir("sf0.001")).events
    archive.write_days(events, store, rows_per_file=20)
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    written = store.latest().read(archive.EVENTS).groupBy(task.alias("task")).count()
    assert written.agg(F.max("count")).first()[0] < 60 and written.agg(F.sum("count")).first()[0] == events.distinct().count()
