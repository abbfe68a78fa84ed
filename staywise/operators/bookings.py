"""Booking fact tables: purchases, cart adds, failed searches and refunds.

Every fact event is a key event, so its visitor is in the cohort by
definition: the builders are narrow filters plus projections over the raw
rows and need no join with the cohort or the profile aggregate.  The
event-name filter runs before any JSON is parsed and is pushed into the scan.
Only the host lookup is a join, against the small site configuration table
(Spark broadcasts it when its measured size is under the broadcast
threshold and falls back to a shuffle join otherwise).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import columns as C
from ..functions import records as R
from .events import USER, identified


def _fact_rows(events: DataFrame, name: str) -> DataFrame:
    rows = identified(events).filter(F.col("event_name") == F.lit(name))
    return rows.select(
        "*",
        C.seconds_between(F.col("event_timestamp"), F.col("user_first_touch_timestamp")).alias(
            "seconds_since_first_touch"
        ),
        R.param_entries(R.parse_params(F.col("event_params"))).alias("_params"),
        R.first_item_fields(R.parse_record_list(F.col("items"))).alias("_item"),
    )


def _item(position: int) -> Column:
    return R.field(F.col("_item"), position)


def with_hotel(df: DataFrame, hotel_hosts: DataFrame) -> DataFrame:
    """``hotel_name`` from the cleaned ``hotelName`` parameter, else the host lookup.

    The host is the text after '://' up to the next '/' of the cleaned
    ``page_location``; it must equal a configured host exactly, so a port or
    an unknown host leaves the name null.
    """
    hosts = hotel_hosts.select(F.col("host").alias("_host"), F.col("hotel_name").alias("_host_hotel"))
    with_host = df.withColumn(
        "_host", C.url_host(R.cleaned_param(F.col("_params"), "page_location"))
    ).withColumn("_named", R.cleaned_param(F.col("_params"), "hotelName"))
    return (
        with_host.join(hosts, "_host", "left")
        .withColumn("hotel_name", F.coalesce(F.col("_named"), F.col("_host_hotel")))
        .drop("_host", "_host_hotel", "_named")
    )


def _stay_metrics(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "total_nights": C.days_between(F.col("check_out"), F.col("check_in")),
            "days_to_check_in": C.days_between(F.col("check_in"), F.col("event_date")),
        }
    )


def _item_booking(events: DataFrame, hotel_hosts: DataFrame, name: str, parse_date) -> DataFrame:
    rows = _fact_rows(events, name).select(
        USER,
        "event_name",
        "event_timestamp",
        "seconds_since_first_touch",
        "_params",
        _item(R.ITEM_ROOM_CODE).alias("room_code"),
        _item(R.ITEM_ROOM_NAME).alias("room_name"),
        _item(R.ITEM_OCCUPANCY).alias("occupancy"),
        parse_date(_item(R.ITEM_CHECK_IN)).alias("check_in"),
        parse_date(_item(R.ITEM_CHECK_OUT)).alias("check_out"),
        _item(R.ITEM_PRICE).try_cast("double").alias("price"),
        C.compact_date(F.col("event_date")).alias("event_date"),
    )
    return _stay_metrics(with_hotel(rows, hotel_hosts))


def build_purchases(events: DataFrame, hotel_hosts: DataFrame) -> DataFrame:
    """Priced purchases: hotel, room, strict ISO stay dates, nights and lead days.

    Rows whose first item gives no readable price are dropped.
    """
    df = _item_booking(events, hotel_hosts, "purchase", C.iso_date)
    return df.filter(F.col("price").isNotNull()).select(*schemas.PURCHASE_COLUMNS)


def build_cart_adds(events: DataFrame, hotel_hosts: DataFrame) -> DataFrame:
    """Cart additions with leniently parsed stay dates; no price filter."""
    df = _item_booking(events, hotel_hosts, "add_to_cart", C.lenient_date)
    return df.select(*schemas.CART_ADD_COLUMNS)


def build_no_availability(events: DataFrame, hotel_hosts: DataFrame) -> DataFrame:
    """Failed availability searches: hotel, requested stay and occupancy from parameters."""
    rows = _fact_rows(events, "no_availability").select(
        USER,
        "event_timestamp",
        "seconds_since_first_touch",
        "_params",
        C.iso_date(R.cleaned_param(F.col("_params"), "checkinDate")).alias("check_in"),
        C.iso_date(R.cleaned_param(F.col("_params"), "checkoutDate")).alias("check_out"),
        R.cleaned_param(F.col("_params"), "room1_occupancy").alias("occupancy"),
        C.compact_date(F.col("event_date")).alias("event_date"),
    )
    return _stay_metrics(with_hotel(rows, hotel_hosts)).select(*schemas.NO_AVAILABILITY_COLUMNS)


def build_refunds(events: DataFrame) -> DataFrame:
    """Refund events with raw parameters and raw first-item fields (exploratory)."""
    rows = _fact_rows(events, "refund")
    raw = {
        "hotel_name": "hotelName",
        "page_location": "page_location",
        "transaction_id": "transaction_id",
        "currency": "currency",
        "value": "value",
    }
    return rows.select(
        USER,
        "event_name",
        "event_date",
        "event_timestamp",
        "seconds_since_first_touch",
        *[R.raw_param(F.col("_params"), key).alias(column) for column, key in raw.items()],
        "items",
        _item(R.ITEM_ROOM_CODE).alias("room_code"),
        _item(R.ITEM_ROOM_NAME).alias("room_name"),
        _item(R.ITEM_OCCUPANCY).alias("occupancy"),
        _item(R.ITEM_CHECK_IN).alias("check_in"),
        _item(R.ITEM_CHECK_OUT).alias("check_out"),
        _item(R.ITEM_PRICE).alias("price"),
    ).select(*schemas.REFUND_COLUMNS)


def canonical_hotels(df: DataFrame, hotel_aliases: DataFrame) -> DataFrame:
    """Replace ``hotel_name`` by the current name where it equals an alias exactly."""
    aliases = hotel_aliases.select(F.col("alias").alias("_alias"), F.col("hotel_name").alias("_current"))
    return (
        df.join(aliases, df["hotel_name"] == aliases["_alias"], "left")
        .withColumn("hotel_name", F.coalesce(F.col("_current"), F.col("hotel_name")))
        .drop("_alias", "_current")
    )


def booking_facts(events: DataFrame, hotel_hosts: DataFrame) -> DataFrame:
    """Purchases, cart adds and failed searches stacked, tagged by ``fact``: the columns that all reports need."""
    return stacked_facts(events, hotel_hosts).select(*schemas.FACT_COLUMNS)


def fact_table(stacked: DataFrame, fact: str, columns: Sequence[str]) -> DataFrame:
    """One fact table out of ``stacked_facts``, as its own builder would return it."""
    return stacked.filter(F.col("fact") == F.lit(fact)).withColumn("event_name", F.col("fact")).select(*columns)


def stacked_facts(events: DataFrame, hotel_hosts: DataFrame) -> DataFrame:
    """Purchases, cart adds and failed searches with the columns of all three, tagged by ``fact``.

    One scan serves all three: the rows of the three event names are parsed
    once and each column takes its fact's rule (item dates, strict for
    purchases and lenient for cart adds; parameter dates and occupancy for
    failed searches; a price only for purchases, which must have one).  The
    result equals the union of the three builders.
    """
    names = {"purchase": "purchase", "add_to_cart": "add_to_cart", "no_availability": "no_availability"}
    rows = identified(events).filter(F.col("event_name").isin(*names))
    parsed = rows.select(
        USER,
        F.col("event_name").alias("fact"),
        "event_timestamp",
        C.seconds_between(F.col("event_timestamp"), F.col("user_first_touch_timestamp")).alias(
            "seconds_since_first_touch"
        ),
        C.compact_date(F.col("event_date")).alias("event_date"),
        R.param_entries(R.parse_params(F.col("event_params"))).alias("_params"),
        R.first_item_fields(R.parse_record_list(F.col("items"))).alias("_item"),
    )
    is_search = F.col("fact") == F.lit("no_availability")
    is_purchase = F.col("fact") == F.lit("purchase")
    item_in, item_out = _item(R.ITEM_CHECK_IN), _item(R.ITEM_CHECK_OUT)
    cols = parsed.select(
        USER, "fact", "event_timestamp", "seconds_since_first_touch", "event_date", "_params",
        F.when(~is_search, _item(R.ITEM_ROOM_CODE)).alias("room_code"),
        F.when(~is_search, _item(R.ITEM_ROOM_NAME)).alias("room_name"),
        F.when(is_search, R.cleaned_param(F.col("_params"), "room1_occupancy"))
        .otherwise(_item(R.ITEM_OCCUPANCY)).alias("occupancy"),
        F.when(is_search, C.iso_date(R.cleaned_param(F.col("_params"), "checkinDate")))
        .when(is_purchase, C.iso_date(item_in)).otherwise(C.lenient_date(item_in)).alias("check_in"),
        F.when(is_search, C.iso_date(R.cleaned_param(F.col("_params"), "checkoutDate")))
        .when(is_purchase, C.iso_date(item_out)).otherwise(C.lenient_date(item_out)).alias("check_out"),
        F.when(is_purchase, _item(R.ITEM_PRICE).try_cast("double")).alias("price"),
    )
    facts = _stay_metrics(with_hotel(cols, hotel_hosts))
    return facts.filter((F.col("fact") != F.lit("purchase")) | F.col("price").isNotNull())


def refund_hotels(events: DataFrame, hotel_hosts: DataFrame) -> DataFrame:
    """``hotel_name`` of every refund, found as for purchases."""
    return with_hotel(_fact_rows(events, "refund").select("_params"), hotel_hosts).select("hotel_name")


def current_hotels(df: DataFrame, hotel_aliases: DataFrame) -> DataFrame:
    """Hotel names without single quotes and surrounding spaces, old names replaced by current ones."""
    def plain(name: str) -> Column:
        return F.trim(F.translate(F.col(name), "'", ""))

    aliases = hotel_aliases.groupBy(plain("alias").alias("alias")).agg(F.min(plain("hotel_name")).alias("hotel_name"))
    return canonical_hotels(df.withColumn("hotel_name", plain("hotel_name")), aliases)


def priced_stays(events: DataFrame, hotel_hosts: DataFrame, hotel_aliases: DataFrame) -> DataFrame:
    """Priced purchases and refunds under current hotel names; rows that were exported twice count once."""
    once = events.filter(F.col("event_name").isin("purchase", "refund")).distinct()
    stays = [_item_booking(once, hotel_hosts, name, C.iso_date).filter("price IS NOT NULL") for name in ("purchase", "refund")]
    return current_hotels(stays[0].unionByName(stays[1]), hotel_aliases).select(
        USER, "event_name", "hotel_name", "check_in", "check_out", "total_nights", "price", "event_timestamp")
