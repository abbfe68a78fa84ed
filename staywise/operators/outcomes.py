"""What became of interest in a hotel: searches without a free room, and rooms that were shown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import records as R
from ..sources.store import written
from .bookings import current_hotels, with_hotel
from .events import USER

#: Events that show a room, in the order of the booking funnel, and the count that each adds to.
ROOM_EVENTS = {"view_item_list": "listed", "view_item": "viewed", "add_to_cart": "carted", "purchase": "booked"}


def search_outcomes(facts: DataFrame) -> DataFrame:
    """Failed searches per hotel, and how many the visitor followed by a booking there, elsewhere, or by none.

    ``facts`` holds searches and purchases under current hotel names.  A search
    is followed by a booking if the visitor's last one is later, so each visitor
    needs one row, however many bookings and searches they have.
    """
    searches = facts.filter("fact = 'no_availability' AND hotel_name IS NOT NULL").select(USER, "hotel_name", "event_timestamp")
    last = facts.filter("fact = 'purchase'").groupBy(USER, "hotel_name").agg(F.max("event_timestamp").alias("last_here"))
    last = written(last, "last_bookings")
    anywhere = last.groupBy(USER).agg(F.max("last_here").alias("last_anywhere"))
    followed = searches.join(last, [USER, "hotel_name"], "left").join(anywhere, USER, "left")
    here, booked = (F.coalesce(F.col(name) > F.col("event_timestamp"), F.lit(False)) for name in ("last_here", "last_anywhere"))
    counts = followed.groupBy("hotel_name").agg(
        F.count("*").alias("failed_searches"), F.count_if(here).alias("booked_same_hotel"),
        F.count_if(booked & ~here).alias("booked_other_hotel"), F.count_if(~booked).alias("not_booked"),
    )
    return counts.withColumn("lost_share", F.col("not_booked") / F.col("failed_searches"))


def room_conversion(events: DataFrame, hotel_hosts: DataFrame, hotel_aliases: DataFrame) -> DataFrame:
    """How often each hotel's rooms are listed, viewed, put in a cart and booked.

    A list shows all its rooms, once each; other events concern their first
    item.  Rows that were exported twice count once, and visitors need not be known.
    """
    rows = events.filter(F.col("event_name").isin(*ROOM_EVENTS)).distinct()
    items = R.parse_record_list(F.col("items"))
    usable = F.filter(R.records(items), lambda item: F.size(item) >= R.ITEM_MIN_FIELDS)
    listed = F.array_distinct(F.transform(usable, lambda item: R.field(item, R.ITEM_ROOM_CODE)))
    first = F.array(R.field(R.first_item_fields(items), R.ITEM_ROOM_CODE))
    shown = rows.select(
        "event_name", R.param_entries(R.parse_params(F.col("event_params"))).alias("_params"),
        F.when(F.col("event_name") == "view_item_list", listed).otherwise(first).alias("rooms"),
    )
    named = current_hotels(with_hotel(shown, hotel_hosts), hotel_aliases).select("hotel_name", "event_name", F.explode("rooms").alias("room_code"))
    counts = named.filter("hotel_name IS NOT NULL AND room_code IS NOT NULL").groupBy("hotel_name", "room_code").agg(
        *[F.count_if(F.col("event_name") == name).alias(count) for name, count in ROOM_EVENTS.items()]
    )
    return counts.withColumn("booked_share", F.when(F.col("listed") > 0, F.col("booked") / F.col("listed")))
