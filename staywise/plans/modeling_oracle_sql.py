"""DuckDB statements for the model tables that have an exact answer.

The conversion table, the cart-completion table (first purchase, else first
cart add, with exact-timestamp ties broken by the row's own columns), the
balanced class weights and the encoded conversion features (one-hot levels
in text order, numbers standardized with the population deviation).
"""

from ..operators.oracle_sql import BUILD_USERS_SQL, BUILD_VISITOR_PROFILES_SQL, cart_adds_sql, purchases_sql

CONVERSION_DATASET_SQL = f"""
SELECT user_pseudo_id, country, device_category, brand, no_availability, refund, num_views, num_events,
       num_engagement, num_scrolls, seconds_since_first_touch, first_event_date, last_event_date,
       CAST(purchase OR add_to_cart AS INTEGER) AS conversion
FROM ({BUILD_VISITOR_PROFILES_SQL})
"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT conversion, CAST(count(*) AS BIGINT) AS rows FROM ({CONVERSION_DATASET_SQL}) GROUP BY conversion)
SELECT conversion, rows,
       (SELECT sum(rows) FROM c) / CAST((SELECT count(*) FROM c) * rows AS DOUBLE) AS weight
FROM c
"""

_TIE_ORDER = ", ".join(
    f"{c} NULLS FIRST" for c in
    ("hotel_name", "room_code", "occupancy", "total_nights", "days_to_check_in", "seconds_since_first_touch")
)

CART_COMPLETION_DATASET_SQL = f"""
WITH s AS (
  SELECT user_pseudo_id, event_timestamp, hotel_name, room_code, occupancy, total_nights, days_to_check_in,
         seconds_since_first_touch, 1 AS purchase FROM ({purchases_sql()})
  UNION ALL
  SELECT user_pseudo_id, event_timestamp, hotel_name, room_code, occupancy, total_nights, days_to_check_in,
         seconds_since_first_touch, 0 AS purchase FROM ({cart_adds_sql()})),
a AS (SELECT s.* REPLACE (coalesce(al.hotel_name, s.hotel_name) AS hotel_name)
      FROM s LEFT JOIN hotel_aliases al ON s.hotel_name = al.alias),
r AS (SELECT *, row_number() OVER (PARTITION BY user_pseudo_id
                                   ORDER BY 1 - purchase, event_timestamp, {_TIE_ORDER}) AS rn FROM a),
u AS ({BUILD_USERS_SQL})
SELECT r.user_pseudo_id, r.hotel_name, r.room_code, r.occupancy, r.total_nights, r.days_to_check_in,
       u.country, u.brand, u.num_views, u.num_events, u.num_engagement, u.num_scrolls,
       r.seconds_since_first_touch, CAST(r.purchase AS INTEGER) AS purchase
FROM r LEFT JOIN u ON r.user_pseudo_id = u.user_pseudo_id
WHERE r.rn = 1
"""

_CATEGORICAL = ("country", "device_category", "brand")
_NUMERIC = ("no_availability", "refund", "num_views", "num_events", "num_engagement", "num_scrolls",
            "seconds_since_first_touch")


def _numeric(c: str) -> str:
    return f"""
SELECT d.user_pseudo_id, '{c}' AS feature,
       CASE WHEN s.sd = 0 THEN 0.0 ELSE (CAST(d.{c} AS DOUBLE) - s.m) / s.sd END AS value
FROM d, (SELECT avg(CAST({c} AS DOUBLE)) AS m, stddev_pop(CAST({c} AS DOUBLE)) AS sd FROM d) s"""


_LEVELS = " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS col, {c} AS v FROM d WHERE {c} IS NOT NULL" for c in _CATEGORICAL
)
_MATCH = " OR ".join(f"(lv.col = '{c}' AND d.{c} = lv.v)" for c in _CATEGORICAL)

CONVERSION_FEATURES_SQL = f"""
WITH d AS ({CONVERSION_DATASET_SQL}),
lv AS ({_LEVELS})
SELECT d.user_pseudo_id, lv.col || '=' || lv.v AS feature, CASE WHEN {_MATCH} THEN 1.0 ELSE 0.0 END AS value
FROM d CROSS JOIN lv
UNION ALL {" UNION ALL ".join(_numeric(c) for c in _NUMERIC)}
"""
