"""Scalar column derivations: times, dates, hosts, event-name tests.

All are built-in Spark expressions; none evaluates Python per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Events that put a visitor in the stored cohort, matched exactly.
KEY_EVENTS = (
    "purchase",
    "no_availability",
    "refund",
    "cancel_booking_attempt",
    "cancel_booking_error",
    "add_to_cart",
)
# Names left out of num_events; every other name, and a null name, counts.
NOT_COUNTED_AS_EVENTS = ("no_availability", "purchase", "refund", "views", "add_to_cart")
# Per-visitor activity counters: output column and the event name counted.
ACTIVITY_COUNTERS = (
    ("num_views", "page_view"),
    ("num_clicks", "click"),
    ("num_engagement", "user_engagement"),
    ("num_scrolls", "scroll"),
)
# Per-visitor flags: output column and the event name flagged.
EVENT_FLAGS = (
    ("purchase", "purchase"),
    ("no_availability", "no_availability"),
    ("refund", "refund"),
    ("add_to_cart", "add_to_cart"),
)

# Date layouts tried in order for leniently typed stay dates: ISO first,
# then day-first with '/', '-' or '.', then month-first with '/', then
# compact; 'd' and 'M' accept one or two digits.
LENIENT_DATE_FORMATS = ("yyyy-MM-dd", "d/M/yyyy", "d-M-yyyy", "d.M.yyyy", "M/d/yyyy", "yyyyMMdd")

UNKNOWN = "Unknown"


def name_is(name: str, column: str = "event_name") -> Column:
    """Null-safe exact match of the event name."""
    return F.col(column).eqNullSafe(F.lit(name))


def is_key_event(column: str = "event_name") -> Column:
    return F.coalesce(F.col(column).isin(*KEY_EVENTS), F.lit(False))


def counts_as_event(column: str = "event_name") -> Column:
    return ~F.coalesce(F.col(column).isin(*NOT_COUNTED_AS_EVENTS), F.lit(False))


def floor_to_millis(micros: Column) -> Column:
    """Epoch microseconds floored (towards minus infinity) to milliseconds."""
    return micros - F.pmod(micros, F.lit(1000))


def event_time(micros: Column) -> Column:
    """Epoch microseconds as a UTC timestamp floored to the millisecond."""
    return F.timestamp_micros(floor_to_millis(micros))


def seconds_between(later_micros: Column, earlier_micros: Column) -> Column:
    """Seconds between two floored epoch-microsecond times; 0 when either is null."""
    diff_ms = millis(later_micros) - millis(earlier_micros)
    return F.coalesce(diff_ms.cast("double") / F.lit(1000.0), F.lit(0.0))


def millis(micros: Column) -> Column:
    """Whole epoch milliseconds of an epoch-microsecond value (floored)."""
    return F.floor(floor_to_millis(micros) / F.lit(1000)).cast("long")


def utc_day(micros: Column) -> Column:
    """UTC day of an epoch-microsecond value."""
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def compact_date(text: Column) -> Column:
    """``yyyyMMdd`` text as a date; unreadable text gives null."""
    return F.try_to_date(text, "yyyyMMdd")


def iso_date(text: Column) -> Column:
    """Strict ``yyyy-MM-dd`` text as a date; other text gives null."""
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )


def lenient_date(text: Column) -> Column:
    """Mixed-layout date text: the first layout in LENIENT_DATE_FORMATS that fits."""
    patterns = (
        r"^\d{4}-\d{2}-\d{2}$",
        r"^\d{1,2}/\d{1,2}/\d{4}$",
        r"^\d{1,2}-\d{1,2}-\d{4}$",
        r"^\d{1,2}\.\d{1,2}\.\d{4}$",
        r"^\d{1,2}/\d{1,2}/\d{4}$",
        r"^\d{8}$",
    )
    return F.coalesce(
        *[
            F.when(text.rlike(p), F.try_to_date(text, fmt))
            for p, fmt in zip(patterns, LENIENT_DATE_FORMATS)
        ]
    )


def url_host(url: Column) -> Column:
    """Host of an http(s) URL: the text after '://' up to the next '/'; null if none."""
    host = F.regexp_extract(url, r"https?://([^/]+)", 1)
    return F.when(host != "", host)


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``; negative allowed; null if either is null."""
    return F.datediff(later, earlier)
