"""Declared schemas of the export tables and of the stored tables.

Nothing is inferred: the raw export is read with ``RAW_EVENTS`` and every
builder returns a fixed column list, so an empty batch or a batch that lacks
some parameter key still yields the same table shape.
"""

from pyspark.sql import types as T

RAW_EVENTS = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_params", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("geo", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("user_first_touch_timestamp", T.LongType()),
        T.StructField("items", T.StringType()),
    ]
)
RAW_EVENT_COLUMNS = [f.name for f in RAW_EVENTS.fields]

HOTEL_HOSTS = T.StructType(
    [T.StructField("host", T.StringType()), T.StructField("hotel_name", T.StringType())]
)
HOTEL_ALIASES = T.StructType(
    [T.StructField("alias", T.StringType()), T.StructField("hotel_name", T.StringType())]
)
FUNNEL_STEPS = T.StructType(
    [T.StructField("step_no", T.LongType()), T.StructField("event_name", T.StringType())]
)

USERS = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("device_category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("purchase", T.BooleanType()),
        T.StructField("no_availability", T.BooleanType()),
        T.StructField("refund", T.BooleanType()),
        T.StructField("add_to_cart", T.BooleanType()),
        T.StructField("num_views", T.LongType()),
        T.StructField("num_events", T.LongType()),
        T.StructField("num_engagement", T.LongType()),
        T.StructField("num_scrolls", T.LongType()),
        T.StructField("seconds_since_first_touch", T.DoubleType()),
        T.StructField("first_event_date", T.DateType()),
        T.StructField("last_event_date", T.DateType()),
    ]
)
USER_COLUMNS = [f.name for f in USERS.fields]

PURCHASE_COLUMNS = [
    "user_pseudo_id", "event_name", "hotel_name", "price", "room_name", "room_code",
    "occupancy", "check_in", "check_out", "event_date", "seconds_since_first_touch",
    "total_nights", "days_to_check_in", "event_timestamp",
]
CART_ADD_COLUMNS = [c for c in PURCHASE_COLUMNS if c != "price"]
NO_AVAILABILITY_COLUMNS = [
    "user_pseudo_id", "hotel_name", "check_in", "check_out", "occupancy", "event_date",
    "seconds_since_first_touch", "total_nights", "days_to_check_in", "event_timestamp",
]
REFUND_COLUMNS = [
    "user_pseudo_id", "event_name", "event_date", "event_timestamp", "seconds_since_first_touch",
    "hotel_name", "page_location", "transaction_id", "currency", "value", "items",
    "room_code", "room_name", "occupancy", "check_in", "check_out", "price",
]
FACT_COLUMNS = [
    "fact", "user_pseudo_id", "hotel_name", "price", "room_code", "occupancy", "check_in",
    "check_out", "event_date", "total_nights", "days_to_check_in", "seconds_since_first_touch",
    "event_timestamp",
]

SESSION_EVENTS = "user_pseudo_id string, event_name string, event_params string, event_timestamp bigint"
