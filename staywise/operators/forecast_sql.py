"""DuckDB statements for what the forecasting jobs report besides their estimates."""

from .oracle_sql import cart_adds_sql
from .visit_sql import PRICED_STAYS_SQL

#: Stays booked before October 2025 on each of the 60 days from then on.
BOOKED_STAYS_SQL = f"""
WITH booked AS (
  SELECT * FROM ({PRICED_STAYS_SQL})
  WHERE event_name = 'purchase' AND hotel_name IS NOT NULL AND event_timestamp < epoch_us(TIMESTAMP '2025-10-01 00:00:00')),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2025-10-01', TIMESTAMP '2025-11-29', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT h.hotel_name, day, count(b.hotel_name) AS booked_stays
FROM (SELECT DISTINCT hotel_name FROM booked) h CROSS JOIN days
LEFT JOIN booked b ON b.hotel_name = h.hotel_name AND day BETWEEN check_in AND check_out
GROUP BY ALL
"""

_KNOWN = "(SELECT * FROM web_events WHERE event_timestamp < epoch_us(TIMESTAMP '2025-12-01 00:00:00'))"

#: The time of the latest cart per visitor that is still open at the start of December 2025.
OPEN_CARTS_SQL = f"""
SELECT user_pseudo_id, max(event_timestamp) AS event_timestamp
FROM ({cart_adds_sql(_KNOWN)}) c
WHERE check_in >= DATE '2025-12-01' AND NOT EXISTS (
  SELECT 1 FROM {_KNOWN} p
  WHERE p.user_pseudo_id = c.user_pseudo_id AND p.event_name = 'purchase' AND p.event_timestamp >= c.event_timestamp)
GROUP BY 1
"""
