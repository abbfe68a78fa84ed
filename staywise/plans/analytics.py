"""Export-folder jobs for the descriptive reports.

Each job reads the export folder, builds the profiles or facts it needs and
returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attribution, bookings, events, outcomes, profiles, reports, sessions
from ..sources.export import open_export
from ..sources.store import SnapshotStore, scratch_store, written


def _visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.build_visitor_profiles(open_export(spark, data_dir).events)


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor profiles, written once for the reports that read them more than once."""
    return written(_visitors(spark, data_dir), "profiles")


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = open_export(spark, data_dir)
    return bookings.booking_facts(ex.events, ex.hotel_hosts)


def _purchases_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = open_export(spark, data_dir)
    return bookings.canonical_hotels(bookings.build_purchases(ex.events, ex.hotel_hosts), ex.hotel_aliases)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = open_export(spark, data_dir)
    return reports.conversion_funnel(ex.events, ex.funnel_steps)


def event_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.event_name_counts(open_export(spark, data_dir).events)


def events_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = events.with_row_fields(events.identified(open_export(spark, data_dir).events))
    return reports.events_by_country(rows.select("country"))


def visitors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.visitors_by_country(_visitors(spark, data_dir))


def top_country_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_country_conversion(profiles.build_users(open_export(spark, data_dir).events))


def mean_events_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mean_events_by_country(_visitors(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_brands(_visitors(spark, data_dir))


def mean_events_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mean_events_by_brand(_visitors(spark, data_dir))


def buyer_days_to_last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.buyer_days_to_last_event(_visitors(spark, data_dir))


def nightly_price_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.nightly_price_by_hotel(_purchases_canonical(spark, data_dir))


def purchases_by_hotel(spark: SparkSession, data_dir: str, exclude_hotel: Optional[str] = None) -> DataFrame:
    return reports.purchases_by_hotel(_purchases_canonical(spark, data_dir), exclude_hotel)


def monthly_checkin_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_checkin_demand(_facts(spark, data_dir))


def daily_stay_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_stay_demand(_facts(spark, data_dir))


def demand_calendar(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    return reports.demand_calendar(reports.daily_stay_demand(_facts(spark, data_dir)), year)


def metric_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.box_stats(_profiles(spark, data_dir), "purchase")


def metric_box_stats_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.box_stats(_profiles(spark, data_dir), "device_category")


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_quantiles(_visitors(spark, data_dir), "purchase")


def user_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_profile(profiles.build_users(open_export(spark, data_dir).events))


def event_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_profile(open_export(spark, data_dir).events)


def hotel_stay_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from booking to check-in, per hotel and check-in month."""
    ex = open_export(spark, data_dir)
    return reports.stay_lead_time(bookings.current_hotels(bookings.build_purchases(ex.events, ex.hotel_hosts), ex.hotel_aliases))


def refund_rate_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds per purchase, with old hotel names counted under the current ones."""
    ex = open_export(spark, data_dir)
    purchases, refunds = bookings.build_purchases(ex.events, ex.hotel_hosts), bookings.refund_hotels(ex.events, ex.hotel_hosts)
    return reports.refund_rate(*[bookings.current_hotels(rows, ex.hotel_aliases) for rows in (purchases, refunds)])


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that get to each step of the booking funnel."""
    ex = open_export(spark, data_dir)
    return sessions.session_funnel(ex.session_events, ex.funnel_steps)


def no_availability_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed searches that led to a booking at the same hotel, at another one, or to none."""
    ex = open_export(spark, data_dir)
    facts = written(bookings.booking_facts(ex.events, ex.hotel_hosts), "facts")
    return outcomes.search_outcomes(bookings.current_hotels(facts, ex.hotel_aliases))


def room_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms that are seen but not booked, per hotel."""
    ex = open_export(spark, data_dir)
    return outcomes.room_conversion(ex.events, ex.hotel_hosts, ex.hotel_aliases)


def attribute_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and revenue per marketing source that last brought the visitor."""
    return attribution.attribute_bookings(open_export(spark, data_dir).session_events)


def revenue_by_stay_month(spark: SparkSession, data_dir: str, store_dir: Optional[str] = None) -> DataFrame:
    """Revenue and refunds per hotel in the months in which guests stay.

    Purchases and refunds without a hotel, a date or a night belong to no month.
    They are published as table ``set_apart`` beside the report.
    """
    ex = open_export(spark, data_dir)
    stays = written(bookings.priced_stays(ex.events, ex.hotel_hosts, ex.hotel_aliases), "stays")
    usable = F.coalesce(F.col("hotel_name").isNotNull() & (F.col("total_nights") > 0), F.lit(False))
    store = SnapshotStore(spark, store_dir) if store_dir else scratch_store(spark, "revenue")
    snapshot = store.begin("revenue_by_stay_month")
    snapshot.write("set_apart", stays.filter(~usable))
    report = snapshot.write("revenue", reports.spread_over_months(stays.filter(usable)))
    snapshot.commit()
    return report
