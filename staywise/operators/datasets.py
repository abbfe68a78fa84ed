"""Model tables derived from profiles and booking facts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from .bookings import canonical_hotels
from .events import USER, identified, with_row_fields
from .profiles import profile_aggregates

CONVERSION_COLUMNS = [
    USER, "country", "device_category", "brand", "no_availability", "refund", "num_views",
    "num_events", "num_engagement", "num_scrolls", "seconds_since_first_touch",
    "first_event_date", "last_event_date", "conversion",
]

CART_COMPLETION_COLUMNS = [
    USER, "hotel_name", "room_code", "occupancy", "total_nights", "days_to_check_in", "country",
    "brand", "num_views", "num_events", "num_engagement", "num_scrolls",
    "seconds_since_first_touch", "purchase",
]


def impute_mean(df: DataFrame, *columns: str) -> DataFrame:
    """Fill nulls of ``columns`` with each column's mean over the table.

    The means are one aggregate (a single row to the Spark driver), then a plain
    fill.  The builders' time since first touch is never null (a missing
    first touch gives 0), so there it changes nothing; it serves tables that
    do carry gaps.
    """
    if not columns:
        return df
    row = df.agg(*[F.avg(c).alias(f"_mean_{c}") for c in columns]).first()
    return df.fillna({c: float(row[f"_mean_{c}"]) for c in columns if row[f"_mean_{c}"] is not None})


def conversion_dataset(profiles: DataFrame) -> DataFrame:
    """One row per visitor: profile features and ``conversion`` = bought or carted."""
    return profiles.withColumn(
        "conversion", (F.col("purchase") | F.col("add_to_cart")).cast("int")
    ).select(*CONVERSION_COLUMNS)


def cart_completion_dataset(
    purchases: DataFrame, cart_adds: DataFrame, users: DataFrame, hotel_aliases: DataFrame
) -> DataFrame:
    """Per buying or carting visitor, the first purchase (else first cart add) with profile features.

    The row is chosen with ``min_by`` in a per-visitor aggregate rather than
    a window, so a visitor with very many cart adds is combined map-side.
    Exact timestamp ties are broken by the row's own columns, which makes
    the choice repeatable.
    """
    cols = ["hotel_name", "room_code", "occupancy", "total_nights", "days_to_check_in",
            "seconds_since_first_touch"]
    stacked = (
        purchases.select(USER, "event_timestamp", *cols, F.lit(1).alias("purchase"))
        .unionByName(cart_adds.select(USER, "event_timestamp", *cols, F.lit(0).alias("purchase")))
    )
    stacked = canonical_hotels(stacked, hotel_aliases)
    order = F.struct(
        (1 - F.col("purchase")).alias("p"), F.col("event_timestamp").alias("t"),
        *[F.col(c).alias(f"k{i}") for i, c in enumerate(cols)],
    )
    first = stacked.groupBy(USER).agg(
        F.min_by(F.struct(*cols, "purchase"), order).alias("row")
    ).select(USER, "row.*")
    profile = users.select(USER, "country", "brand", "num_views", "num_events", "num_engagement", "num_scrolls")
    return first.join(profile, USER, "left").select(*CART_COMPLETION_COLUMNS)


def visitor_snapshots(events: DataFrame, days: Sequence[dt.date], horizon: int = 30) -> DataFrame:
    """Every visitor's profile as known at the start of each of ``days`` (UTC), and what the visitor did next.

    ``converts_in_<horizon>_days`` is 1 if the visitor buys or carts within
    ``horizon`` days from then on.  Rows are parsed once and combined within map
    tasks, so what is shuffled is one partial profile per visitor and snapshot.
    """
    micros = F.array(*[F.lit(int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000) for d in days])
    at, length = F.col("event_timestamp"), horizon * 86_400_000_000
    rows = with_row_fields(identified(events)).select(
        USER, "event_name", "event_date", "event_timestamp", "seconds_since_first_touch", "city", "country", "device_category", "brand",
        F.explode(F.filter(micros, lambda start: start > at)).alias("snapshot"),
    )
    profiles = rows.groupBy("snapshot", USER).agg(*profile_aggregates())
    wanted = identified(events).filter(F.col("event_name").isin("purchase", "add_to_cart"))
    soon = F.filter(micros, lambda start: (start <= at) & (at < start + length))
    converts = wanted.select(USER, F.explode(soon).alias("snapshot")).distinct().withColumn("converts", F.lit(1))
    return profiles.join(converts, ["snapshot", USER], "left").select(
        F.timestamp_micros("snapshot").cast("date").alias("snapshot_date"), *schemas.USER_COLUMNS,
        F.coalesce("converts", F.lit(0)).alias(f"converts_in_{horizon}_days"),
    )


#: Numeric features of a snapshot; counters and times are on a log scale, as a few visitors have very many events.
SNAPSHOT_NUMERIC = ("purchase", "no_availability", "refund", "add_to_cart", "num_views", "num_events", "num_engagement", "num_scrolls",
                    "seconds_since_first_touch", "days_since_first_event", "days_since_last_event")


def snapshot_features(snapshots: DataFrame) -> DataFrame:
    """Snapshots with dates as days before the snapshot, and numbers as signed logarithms."""
    days = {f"days_since_{which}_event": F.coalesce(F.datediff("snapshot_date", f"{which}_event_date"), F.lit(0)) for which in ("first", "last")}
    numbers = {c: F.signum(x) * F.log1p(F.abs(x)) for c, x in [(c, F.col(c).cast("double")) for c in SNAPSHOT_NUMERIC[4:]]}
    return snapshots.withColumns(days).withColumns(numbers)


def open_carts(carts: DataFrame, events: DataFrame, run_date: dt.date) -> DataFrame:
    """Each visitor's latest cart for a stay from ``run_date`` on, unless the visitor bought anything since.

    A purchase after the latest such cart also closes the earlier ones, so one row
    per visitor decides, however many carts they filled.
    """
    others = [c for c in carts.columns if c not in (USER, "event_timestamp")]
    latest = carts.groupBy(USER).agg(F.max(F.when(F.col("check_in") >= F.lit(run_date), F.struct("event_timestamp", *others))).alias("cart"))
    bought = identified(events).filter(F.col("event_name") == "purchase").groupBy(USER).agg(F.max("event_timestamp").alias("last_purchase"))
    still_open = F.col("cart").isNotNull() & (F.col("last_purchase").isNull() | (F.col("last_purchase") < F.col("cart.event_timestamp")))
    return latest.join(bought, USER, "left").filter(still_open).select(USER, "cart.*")
