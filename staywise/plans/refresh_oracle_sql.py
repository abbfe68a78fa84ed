"""DuckDB statements for the refreshed tables, written from their definitions.

A refreshed table is the stored table (built from events before the day
before the run date) with touched visitors' rows replaced by rows rebuilt
from their visible history.  The backfill result is stated per visitor:
the profile over the visitor's events before the latest run date at which
the visitor was touched, or before the initial cut-off.  These statements
recompute that directly, without replaying days, so they check the
snapshot machinery as well as the operators.
"""

from ..operators.oracle_sql import (
    KEY_EVENTS_SQL,
    cart_adds_sql,
    no_availability_sql,
    profiles_sql,
    purchases_sql,
)

DAY_US = 86_400_000_000
# 2025-06-30 and 2025-07-01 00:00 UTC in epoch microseconds (run date 2025-07-01).
WINDOW_START_US = 1_751_241_600_000_000
RUN_DATE_US = 1_751_328_000_000_000

_TOUCHED = f"""(SELECT DISTINCT user_pseudo_id FROM web_events
  WHERE user_pseudo_id IS NOT NULL AND event_name IN {KEY_EVENTS_SQL}
    AND event_timestamp >= {WINDOW_START_US} AND event_timestamp < {RUN_DATE_US})"""
_STORED_SOURCE = f"(SELECT * FROM web_events WHERE event_timestamp < {WINDOW_START_US})"
_REBUILT_SOURCE = (
    f"(SELECT * FROM web_events WHERE event_timestamp < {RUN_DATE_US} "
    f"AND user_pseudo_id IN {_TOUCHED})"
)


def _replaced(builder) -> str:
    return f"""
SELECT * FROM ({builder(_STORED_SOURCE)}) s WHERE s.user_pseudo_id NOT IN {_TOUCHED}
UNION ALL
SELECT * FROM ({builder(_REBUILT_SOURCE)})
"""


REFRESH_USERS_SQL = _replaced(lambda src: profiles_sql(True, src))
REFRESH_PURCHASES_SQL = _replaced(purchases_sql)
REFRESH_CART_ADDS_SQL = _replaced(cart_adds_sql)
REFRESH_NO_AVAILABILITY_SQL = _replaced(no_availability_sql)
DAILY_UPDATE_SQL = REFRESH_USERS_SQL

INITIAL_LOAD_SQL = f"""
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({profiles_sql(True)})
UNION ALL SELECT 'purchases', CAST(count(*) AS BIGINT) FROM ({purchases_sql()})
UNION ALL SELECT 'no_availability', CAST(count(*) AS BIGINT) FROM ({no_availability_sql()})
UNION ALL SELECT 'cart_adds', CAST(count(*) AS BIGINT) FROM ({cart_adds_sql()})
"""

# Backfill from 2025-06-01 to 2025-06-30: initial state before 2025-05-31,
# run dates 2025-06-01 ... 2025-06-30 touch key events in [2025-05-31, 2025-06-30).
BACKFILL_START_US = 1_748_649_600_000_000  # 2025-05-31 00:00 UTC
BACKFILL_END_US = 1_751_241_600_000_000  # 2025-06-30 00:00 UTC

_BACKFILL_SOURCE = f"""(
  WITH tt AS (
    SELECT user_pseudo_id, max((event_timestamp // {DAY_US} + 1) * {DAY_US}) AS t
    FROM web_events
    WHERE user_pseudo_id IS NOT NULL AND event_name IN {KEY_EVENTS_SQL}
      AND event_timestamp >= {BACKFILL_START_US} AND event_timestamp < {BACKFILL_END_US}
    GROUP BY user_pseudo_id),
  init AS (
    SELECT DISTINCT user_pseudo_id FROM web_events
    WHERE user_pseudo_id IS NOT NULL AND event_name IN {KEY_EVENTS_SQL}
      AND event_timestamp < {BACKFILL_START_US}),
  cut AS (
    SELECT u.user_pseudo_id, coalesce(tt.t, {BACKFILL_START_US}) AS t
    FROM (SELECT user_pseudo_id FROM init UNION SELECT user_pseudo_id FROM tt) u
    LEFT JOIN tt ON u.user_pseudo_id = tt.user_pseudo_id)
  SELECT e.* FROM web_events e JOIN cut ON e.user_pseudo_id = cut.user_pseudo_id
  WHERE e.event_timestamp < cut.t)"""

DAILY_BACKFILL_SQL = profiles_sql(True, _BACKFILL_SOURCE)

# 180 days before 2026-01-01, 00:00 UTC.
_EXPIRY_LIMIT = "epoch_us(TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 180 DAY)"
_EXPIRED = f"(SELECT user_pseudo_id FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1 HAVING max(event_timestamp) < {_EXPIRY_LIMIT})"
KEPT_EVENTS_SQL = f"""
SELECT * FROM web_events
WHERE CASE WHEN user_pseudo_id IS NULL THEN event_timestamp >= {_EXPIRY_LIMIT} ELSE user_pseudo_id NOT IN {_EXPIRED} END
"""


def _sizes(name: str, before: str, kept: str) -> str:
    return f"""
SELECT '{name}' AS table_name, b.n AS rows_before, b.n - k.n AS rows_removed, k.n AS rows_kept
FROM (SELECT count(*) AS n FROM {before}) b, (SELECT count(*) AS n FROM {kept}) k"""


_BUILDERS = {"users": lambda source: profiles_sql(True, source), "purchases": purchases_sql, "no_availability": no_availability_sql, "cart_adds": cart_adds_sql}
EXPIRE_VISITORS_SQL = " UNION ALL ".join(
    [_sizes("events", "web_events", f"({KEPT_EVENTS_SQL})")]
    + [_sizes(name, f"({build('web_events')})", f"({build(f'({KEPT_EVENTS_SQL})')})") for name, build in _BUILDERS.items()]
)
