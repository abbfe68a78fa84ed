"""DuckDB statements that state what the event-table operators return.

They are an independent second implementation used by the test-suite: the
export tables are registered as DuckDB views under their own names
(``web_events``, ``hotel_hosts``, ``hotel_aliases``, ``funnel_steps``) and
each statement's rows must equal the Spark operator's rows as a bag.  The
JSON is read with DuckDB's own JSON functions, so a flattening mistake in
the Spark expressions does not repeat here.
"""

KEY_EVENTS_SQL = (
    "('purchase', 'no_availability', 'refund', 'cancel_booking_attempt', "
    "'cancel_booking_error', 'add_to_cart')"
)
NOT_COUNTED_SQL = "('no_availability', 'purchase', 'refund', 'views', 'add_to_cart')"


def _millis(col: str) -> str:
    return f"(({col} - ((({col}) % 1000) + 1000) % 1000) // 1000)"


SECONDS_SINCE_FIRST_TOUCH = (
    f"coalesce(CAST({_millis('event_timestamp')} - {_millis('user_first_touch_timestamp')} AS DOUBLE)"
    " / 1000.0::DOUBLE, 0.0::DOUBLE)"
)


def _json_field(col: str, position: int) -> str:
    return f"CASE WHEN json_valid({col}) THEN json_extract_string({col}, '$.v.f[{position}].v') END"


def row_fields_sql(source: str = "web_events") -> str:
    """Identified rows of ``source`` (a table name or a parenthesised query) with row fields."""
    return f"""
SELECT e.*,
  {_json_field('geo', 0)} AS city,
  {_json_field('geo', 1)} AS country,
  {_json_field('device', 0)} AS device_category,
  {_json_field('device', 1)} AS brand,
  {SECONDS_SINCE_FIRST_TOUCH} AS seconds_since_first_touch,
  make_timestamp(event_timestamp - (((event_timestamp % 1000) + 1000) % 1000)) AS event_time
FROM {source} e
WHERE user_pseudo_id IS NOT NULL
"""


ROW_FIELDS_SQL = row_fields_sql()

KEY_EVENT_USERS_SQL = f"""
SELECT user_pseudo_id, count(*)::BIGINT AS key_events
FROM web_events
WHERE user_pseudo_id IS NOT NULL AND event_name IN {KEY_EVENTS_SQL}
GROUP BY user_pseudo_id
"""

COHORT_EVENTS_SQL = f"""
SELECT e.user_pseudo_id, e.event_name, e.event_params, e.device, e.geo, e.event_date,
       e.event_timestamp, e.user_first_touch_timestamp, e.items
FROM web_events e
WHERE e.user_pseudo_id IN (
  SELECT user_pseudo_id FROM web_events
  WHERE user_pseudo_id IS NOT NULL AND event_name IN {KEY_EVENTS_SQL})
"""


def _counters(alias: str = "") -> str:
    p = alias
    return f"""
    count(*) FILTER (WHERE {p}event_name = 'page_view')::BIGINT AS num_views,
    count(*) FILTER (WHERE {p}event_name = 'click')::BIGINT AS num_clicks,
    count(*) FILTER (WHERE {p}event_name = 'user_engagement')::BIGINT AS num_engagement,
    count(*) FILTER (WHERE {p}event_name = 'scroll')::BIGINT AS num_scrolls,
    count(*) FILTER (WHERE {p}event_name IS NULL OR {p}event_name NOT IN {NOT_COUNTED_SQL})::BIGINT AS num_events"""


ENRICH_EVENTS_SQL = f"""
WITH r AS ({ROW_FIELDS_SQL}),
c AS (
  SELECT user_pseudo_id, {_counters()}
  FROM r GROUP BY user_pseudo_id
  HAVING count(*) FILTER (WHERE event_name IN {KEY_EVENTS_SQL}) > 0)
SELECT r.user_pseudo_id, r.event_name, r.event_date, r.event_timestamp, r.event_time,
       r.seconds_since_first_touch, r.city, r.country, r.device_category, r.brand,
       c.num_views, c.num_clicks, c.num_engagement, c.num_scrolls, c.num_events
FROM r JOIN c ON r.user_pseudo_id = c.user_pseudo_id
"""


def _top_value(value_expr: str, name: str) -> str:
    return f"""{name} AS (
  SELECT user_pseudo_id, v FROM (
    SELECT user_pseudo_id, v,
           row_number() OVER (PARTITION BY user_pseudo_id ORDER BY n DESC, v) AS rn
    FROM (SELECT user_pseudo_id, {value_expr} AS v, count(*) AS n
          FROM r WHERE {value_expr} IS NOT NULL GROUP BY ALL))
  WHERE rn = 1)"""


def profiles_sql(cohort_only: bool, source: str = "web_events") -> str:
    """Visitor profiles over the rows of ``source``; only key-event visitors when ``cohort_only``."""
    having = "WHERE a.key_events > 0" if cohort_only else ""
    return f"""
WITH r AS ({row_fields_sql(source)}),
a AS (
  SELECT user_pseudo_id,
    coalesce(bool_or(event_name IS NOT DISTINCT FROM 'purchase'), false) AS purchase,
    coalesce(bool_or(event_name IS NOT DISTINCT FROM 'no_availability'), false) AS no_availability,
    coalesce(bool_or(event_name IS NOT DISTINCT FROM 'refund'), false) AS refund,
    coalesce(bool_or(event_name IS NOT DISTINCT FROM 'add_to_cart'), false) AS add_to_cart,
    {_counters()},
    max(seconds_since_first_touch) AS seconds_since_first_touch,
    CAST(try_strptime(min(event_date), '%Y%m%d') AS DATE) AS first_event_date,
    CAST(try_strptime(max(event_date), '%Y%m%d') AS DATE) AS last_event_date,
    count(*) FILTER (WHERE event_name IN {KEY_EVENTS_SQL}) AS key_events
  FROM r GROUP BY user_pseudo_id),
{_top_value('city', 'mcity')},
{_top_value('country', 'mcountry')},
{_top_value("CASE WHEN device_category = 'None' THEN 'Unknown' ELSE device_category END", 'mdevice')},
{_top_value("coalesce(brand, 'Unknown')", 'mbrand')},
fcity AS (
  SELECT user_pseudo_id, city AS v FROM (
    SELECT user_pseudo_id, city,
           row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp, city) AS rn
    FROM r WHERE city IS NOT NULL AND city <> '')
  WHERE rn = 1)
SELECT a.user_pseudo_id,
  CASE WHEN mcity.v IS NOT NULL AND NOT regexp_full_match(mcity.v, '\\s*') THEN mcity.v
       ELSE coalesce(fcity.v, 'Unknown') END AS city,
  coalesce(mcountry.v, 'Unknown') AS country,
  coalesce(mdevice.v, 'Unknown') AS device_category,
  coalesce(mbrand.v, 'Unknown') AS brand,
  a.purchase, a.no_availability, a.refund, a.add_to_cart,
  a.num_views, a.num_events, a.num_engagement, a.num_scrolls,
  a.seconds_since_first_touch, a.first_event_date, a.last_event_date
FROM a
LEFT JOIN mcity ON a.user_pseudo_id = mcity.user_pseudo_id
LEFT JOIN fcity ON a.user_pseudo_id = fcity.user_pseudo_id
LEFT JOIN mcountry ON a.user_pseudo_id = mcountry.user_pseudo_id
LEFT JOIN mdevice ON a.user_pseudo_id = mdevice.user_pseudo_id
LEFT JOIN mbrand ON a.user_pseudo_id = mbrand.user_pseudo_id
{having}
"""


BUILD_USERS_SQL = profiles_sql(cohort_only=True)
BUILD_VISITOR_PROFILES_SQL = profiles_sql(cohort_only=False)


def _param_text(key: str) -> str:
    """Filled slots of the last entry named ``key`` joined by ', ' (null if none)."""
    entry = f"list_filter(entries, lambda x: (x ->> '$[0].v') = '{key}')[-1]"
    vals = (
        f"list_filter(list_transform(json_extract({entry}, '$[1].v.f[*].v'), lambda s: s ->> '$'),"
        " lambda v: v IS NOT NULL)"
    )
    return f"CASE WHEN len({vals}) > 0 THEN array_to_string({vals}, ', ') END"


def _clean(text: str) -> str:
    return f"translate({text}, '[]''', '')"


def _item_text(position: int) -> str:
    return f"CASE WHEN len(item) >= 10 THEN item[{position + 1}] ->> '$' END"


def _iso_date(text: str) -> str:
    return (
        f"CAST(CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN try_strptime({text}, '%Y-%m-%d') END AS DATE)"
    )


def _lenient_date(text: str) -> str:
    layouts = [
        ("\\d{4}-\\d{2}-\\d{2}", "%Y-%m-%d"),
        ("\\d{1,2}/\\d{1,2}/\\d{4}", "%d/%m/%Y"),
        ("\\d{1,2}-\\d{1,2}-\\d{4}", "%d-%m-%Y"),
        ("\\d{1,2}\\.\\d{1,2}\\.\\d{4}", "%d.%m.%Y"),
        ("\\d{1,2}/\\d{1,2}/\\d{4}", "%m/%d/%Y"),
        ("\\d{8}", "%Y%m%d"),
    ]
    parts = ", ".join(
        f"CASE WHEN regexp_full_match({text}, '{rx}') THEN try_strptime({text}, '{fmt}') END"
        for rx, fmt in layouts
    )
    return f"CAST(coalesce({parts}) AS DATE)"


def _fact_source(event_name: str, source: str = "web_events") -> str:
    return f"""
SELECT user_pseudo_id, event_name, event_date AS event_date_text, event_timestamp, items,
  {SECONDS_SINCE_FIRST_TOUCH} AS seconds_since_first_touch,
  CASE WHEN json_valid(event_params) THEN json_extract(event_params, '$.v[*].v.f') END AS entries,
  CASE WHEN json_valid(items) THEN json_extract(items, '$.v[0].v.f[*].v') END AS item
FROM {source}
WHERE user_pseudo_id IS NOT NULL AND event_name = '{event_name}'
"""


_HOTEL = """coalesce(named_hotel, (SELECT h.hotel_name FROM hotel_hosts h
   WHERE h.host = nullif(regexp_extract(page_location, 'https?://([^/]+)', 1), '')))"""


def item_fact_sql(event_name: str, parse_date, priced: bool, source: str = "web_events") -> str:
    price = "price, " if priced else ""
    where = "WHERE price IS NOT NULL" if priced else ""
    return f"""
WITH f AS ({_fact_source(event_name, source)}),
g AS (
  SELECT *,
    {_clean(_param_text('hotelName'))} AS named_hotel,
    {_clean(_param_text('page_location'))} AS page_location,
    {_item_text(0)} AS room_code, {_item_text(1)} AS room_name, {_item_text(5)} AS occupancy,
    {parse_date(_item_text(6))} AS check_in, {parse_date(_item_text(7))} AS check_out,
    TRY_CAST({_item_text(9)} AS DOUBLE) AS price,
    CAST(try_strptime(event_date_text, '%Y%m%d') AS DATE) AS event_date
  FROM f)
SELECT user_pseudo_id, event_name, {_HOTEL} AS hotel_name, {price}room_name, room_code, occupancy,
  check_in, check_out, event_date, seconds_since_first_touch,
  CAST(date_diff('day', check_in, check_out) AS INTEGER) AS total_nights,
  CAST(date_diff('day', event_date, check_in) AS INTEGER) AS days_to_check_in,
  event_timestamp
FROM g {where}
"""


def purchases_sql(source: str = "web_events") -> str:
    return item_fact_sql("purchase", _iso_date, priced=True, source=source)


def cart_adds_sql(source: str = "web_events") -> str:
    return item_fact_sql("add_to_cart", _lenient_date, priced=False, source=source)


BUILD_PURCHASES_SQL = purchases_sql()
BUILD_CART_ADDS_SQL = cart_adds_sql()


def no_availability_sql(source: str = "web_events") -> str:
    return f"""
WITH f AS ({_fact_source('no_availability', source)}),
g AS (
  SELECT *,
    {_clean(_param_text('hotelName'))} AS named_hotel,
    {_clean(_param_text('page_location'))} AS page_location,
    {_iso_date(_clean(_param_text('checkinDate')))} AS check_in,
    {_iso_date(_clean(_param_text('checkoutDate')))} AS check_out,
    {_clean(_param_text('room1_occupancy'))} AS occupancy,
    CAST(try_strptime(event_date_text, '%Y%m%d') AS DATE) AS event_date
  FROM f)
SELECT user_pseudo_id, {_HOTEL} AS hotel_name, check_in, check_out, occupancy, event_date,
  seconds_since_first_touch,
  CAST(date_diff('day', check_in, check_out) AS INTEGER) AS total_nights,
  CAST(date_diff('day', event_date, check_in) AS INTEGER) AS days_to_check_in,
  event_timestamp
FROM g
"""


BUILD_NO_AVAILABILITY_SQL = no_availability_sql()

BUILD_REFUNDS_SQL = f"""
WITH f AS ({_fact_source('refund')})
SELECT user_pseudo_id, event_name, event_date_text AS event_date, event_timestamp,
  seconds_since_first_touch,
  {_param_text('hotelName')} AS hotel_name,
  {_param_text('page_location')} AS page_location,
  {_param_text('transaction_id')} AS transaction_id,
  {_param_text('currency')} AS currency,
  {_param_text('value')} AS value,
  items,
  {_item_text(0)} AS room_code, {_item_text(1)} AS room_name, {_item_text(5)} AS occupancy,
  {_item_text(6)} AS check_in, {_item_text(7)} AS check_out, {_item_text(9)} AS price
FROM f
"""

FLATTEN_EVENT_PARAMS_SQL = """
WITH p AS (
  SELECT user_pseudo_id, event_name, event_timestamp,
         json_extract(event_params, '$.v[*].v.f') AS entries
  FROM web_events WHERE json_valid(event_params)),
u AS (
  SELECT user_pseudo_id, event_name, event_timestamp,
         unnest(range(len(entries))) AS entry_no, unnest(entries) AS entry
  FROM p)
SELECT user_pseudo_id, event_name, event_timestamp, CAST(entry_no AS INTEGER) AS entry_no,
  entry ->> '$[0].v' AS param_key,
  list_filter(list_transform(json_extract(entry, '$[1].v.f[*].v'), lambda s: s ->> '$'),
              lambda v: v IS NOT NULL) AS param_values
FROM u
"""


def _day_window(lo_micros: int, hi_micros: int) -> str:
    return f"event_timestamp >= {lo_micros} AND event_timestamp < {hi_micros}"


# 2025-06-30 00:00 UTC and 2025-07-01 00:00 UTC in epoch microseconds.
EVENTS_ON_DAY_SQL = f"""
SELECT user_pseudo_id, event_name, event_params, device, geo, event_date, event_timestamp,
       user_first_touch_timestamp, items
FROM web_events WHERE {_day_window(1751241600000000, 1751328000000000)}
"""

TOUCHED_USERS_SQL = f"""
SELECT DISTINCT user_pseudo_id FROM web_events
WHERE user_pseudo_id IS NOT NULL AND event_name IN {KEY_EVENTS_SQL}
  AND {_day_window(1751241600000000, 1751328000000000)}
"""

INGEST_EVENTS_SQL = """
SELECT user_pseudo_id, event_name, event_timestamp,
  make_timestamp(event_timestamp - (((event_timestamp % 1000) + 1000) % 1000)) AS event_time,
  make_timestamp(user_first_touch_timestamp - (((user_first_touch_timestamp % 1000) + 1000) % 1000)) AS first_touch_time,
  CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_date_local,
  json_extract_string(geo, '$.v.f[0].v') AS city,
  json_extract_string(geo, '$.v.f[1].v') AS country,
  json_extract_string(device, '$.v.f[0].v') AS device_category,
  json_extract_string(device, '$.v.f[1].v') AS brand,
  list_transform(json_extract(event_params, '$.v[*].v.f'), lambda x: x ->> '$[0].v') AS param_keys,
  CAST(json_array_length(items, '$.v') AS INTEGER) AS item_count
FROM web_events
WHERE coalesce(json_valid(geo), true) AND coalesce(json_valid(device), true)
  AND coalesce(json_valid(event_params), true) AND coalesce(json_valid(items), true)
"""
