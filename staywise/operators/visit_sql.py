"""DuckDB statements for the jobs on visits, marketing sources, stay revenue, visitor snapshots and event days.

They state the rows by the direct definition: stays are expanded into single
nights, every booking is compared with all touches of its visitor, and each
snapshot is a profile query of its own.
"""

import datetime as dt

from .oracle_sql import _clean, _iso_date, _param_text, item_fact_sql, profiles_sql


def _session_params(*keys: str) -> str:
    values = ", ".join(f"{_clean(_param_text(key))} AS {key}" for key in keys)
    return f"""
SELECT user_pseudo_id, event_name, event_timestamp, {values}
FROM (SELECT *, CASE WHEN json_valid(event_params) THEN json_extract(event_params, '$.v[*].v.f') END AS entries
      FROM (SELECT DISTINCT user_pseudo_id, event_name, event_params, event_timestamp FROM session_events))
WHERE user_pseudo_id IS NOT NULL"""


SESSIONS_SQL = f"""
WITH r AS ({_session_params('ga_session_id', 'page_location', 'transaction_id')})
SELECT user_pseudo_id, ga_session_id,
  row_number() OVER (PARTITION BY user_pseudo_id ORDER BY min(event_timestamp), ga_session_id) AS session_no,
  min(event_timestamp) AS started, max(event_timestamp) AS ended, count(*) AS events,
  count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
  first(page_location ORDER BY event_timestamp, page_location) FILTER (WHERE page_location IS NOT NULL) AS landing_page,
  count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase') AS bookings
FROM r WHERE ga_session_id IS NOT NULL GROUP BY user_pseudo_id, ga_session_id
"""

BOOKING_SOURCES_SQL = f"""
WITH r AS ({_session_params('page_location', 'transaction_id', 'value')}),
touches AS (
  SELECT user_pseudo_id, event_timestamp AS touched, lower(regexp_extract(page_location, 'utm_source=([^&#]*)', 1)) AS source
  FROM r WHERE contains(page_location, 'utm_source=')),
bookings AS (
  SELECT user_pseudo_id, transaction_id, min(event_timestamp) AS booked, coalesce(max(TRY_CAST(value AS DOUBLE)), 0) AS worth
  FROM r WHERE event_name = 'purchase' AND transaction_id IS NOT NULL GROUP BY ALL),
credited AS (
  SELECT b.user_pseudo_id, b.transaction_id, worth, first(source ORDER BY touched DESC, source) AS source
  FROM bookings b LEFT JOIN touches t ON t.user_pseudo_id = b.user_pseudo_id AND touched <= booked AND source <> ''
  GROUP BY ALL)
SELECT coalesce(source, '(direct)') AS source, count(*) AS bookings, sum(worth) AS revenue FROM credited GROUP BY 1
"""

_ONCE = "(SELECT DISTINCT * FROM web_events)"

PRICED_STAYS_SQL = f"""
WITH stays AS (
  SELECT * FROM ({item_fact_sql('purchase', _iso_date, priced=True, source=_ONCE)})
  UNION ALL SELECT * FROM ({item_fact_sql('refund', _iso_date, priced=True, source=_ONCE)})),
aliases AS (
  SELECT trim(replace(alias, '''', '')) AS alias, min(trim(replace(hotel_name, '''', ''))) AS current_name
  FROM hotel_aliases GROUP BY 1)
SELECT s.* REPLACE (coalesce(current_name, trim(replace(hotel_name, '''', ''))) AS hotel_name)
FROM stays s LEFT JOIN aliases ON alias = trim(replace(hotel_name, '''', ''))
"""

STAY_REVENUE_SQL = f"""
WITH nights AS (
  SELECT event_name, hotel_name, price / total_nights AS share,
         unnest(generate_series(check_in::TIMESTAMP, check_out::TIMESTAMP - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS night
  FROM ({PRICED_STAYS_SQL}) WHERE hotel_name IS NOT NULL AND total_nights > 0)
SELECT hotel_name, CAST(date_trunc('month', night) AS DATE) AS month,
  count(*) FILTER (WHERE event_name = 'purchase') AS nights,
  coalesce(sum(share) FILTER (WHERE event_name = 'purchase'), 0) AS revenue,
  coalesce(sum(share) FILTER (WHERE event_name = 'refund'), 0) AS refunded
FROM nights GROUP BY ALL
"""


def _snapshot(day: dt.date) -> str:
    start = f"epoch_us(TIMESTAMP '{day} 00:00:00')"
    known = profiles_sql(cohort_only=False, source=f"(SELECT * FROM web_events WHERE event_timestamp < {start})")
    return f"""
SELECT DATE '{day}' AS snapshot_date, p.*,
  CAST(p.user_pseudo_id IN (
    SELECT user_pseudo_id FROM web_events
    WHERE user_pseudo_id IS NOT NULL AND event_name IN ('purchase', 'add_to_cart')
      AND event_timestamp >= {start} AND event_timestamp < {start} + 30 * 86400000000) AS INTEGER) AS converts_in_30_days
FROM ({known}) p"""


VISITOR_SNAPSHOTS_SQL = " UNION ALL ".join(_snapshot(dt.date(2025, month, 1)) for month in range(2, 13))

EVENT_DAYS_SQL = """
WITH dated AS (SELECT *, CAST(make_timestamp(event_timestamp) AS DATE) AS event_day FROM web_events),
once AS (SELECT DISTINCT * FROM dated)
SELECT event_day, rows_in, rows_written
FROM (SELECT event_day, count(*) AS rows_in FROM dated GROUP BY 1)
JOIN (SELECT event_day, count(*) AS rows_written FROM once GROUP BY 1) USING (event_day)
"""
