"""DuckDB statements that state what the descriptive reports return.

Same conventions as ``oracle_sql``: the export tables are DuckDB views
under their own names.  The daily demand statement expands every stay into
its days (the direct definition) while the Spark operator sums boundary
deltas, so the two check each other.
"""

from .oracle_sql import (
    BUILD_CART_ADDS_SQL,
    BUILD_NO_AVAILABILITY_SQL,
    BUILD_PURCHASES_SQL,
    BUILD_USERS_SQL,
    BUILD_VISITOR_PROFILES_SQL,
)

CONVERSION_FUNNEL_SQL = """
WITH c AS (SELECT event_name, count(*) AS n FROM web_events GROUP BY event_name),
s AS (SELECT CAST(f.step_no AS INTEGER) AS step_no, f.event_name, CAST(coalesce(c.n, 0) AS BIGINT) AS events
      FROM funnel_steps f LEFT JOIN c ON f.event_name = c.event_name)
SELECT s.step_no, s.event_name, s.events,
       CASE WHEN p.events > 0 THEN CAST(s.events AS DOUBLE) / p.events END AS share_of_previous
FROM s LEFT JOIN s AS p ON p.step_no = s.step_no - 1
"""

EVENT_NAME_COUNTS_SQL = """
SELECT event_name, events, CAST(row_number() OVER (ORDER BY events DESC, event_name) AS INTEGER) AS rank
FROM (SELECT event_name, CAST(count(*) AS BIGINT) AS events FROM web_events
      WHERE user_pseudo_id IS NOT NULL AND event_name IS NOT NULL GROUP BY event_name)
"""

EVENTS_BY_COUNTRY_SQL = """
WITH r AS (
  SELECT CASE WHEN json_valid(geo) THEN json_extract_string(geo, '$.v.f[1].v') END AS country
  FROM web_events WHERE user_pseudo_id IS NOT NULL),
top AS (SELECT country FROM r WHERE country IS NOT NULL GROUP BY country
        ORDER BY count(*) DESC, country LIMIT 10)
SELECT coalesce(t.country, 'Other') AS country_group, CAST(count(*) AS BIGINT) AS events
FROM r LEFT JOIN top t ON r.country = t.country GROUP BY 1
"""


def _bucketed(source_sql: str, column: str, n: int, group: str) -> str:
    return f"""
p AS ({source_sql}),
top AS (SELECT {column} AS v FROM p WHERE {column} IS NOT NULL GROUP BY {column}
        ORDER BY count(*) DESC, {column} LIMIT {n}),
b AS (SELECT p.*, coalesce(top.v, 'Other') AS {group} FROM p LEFT JOIN top ON p.{column} = top.v)"""


VISITORS_BY_COUNTRY_SQL = f"""
WITH {_bucketed(BUILD_VISITOR_PROFILES_SQL, 'country', 10, 'country_group')}
SELECT country_group, CAST(count(*) AS BIGINT) AS visitors,
       count(*) / CAST((SELECT count(*) FROM p) AS DOUBLE) AS share
FROM b GROUP BY country_group
"""

TOP_COUNTRY_CONVERSION_SQL = f"""
WITH {_bucketed(BUILD_USERS_SQL, 'country', 10, 'country_group')}
SELECT country_group, CAST(count(*) AS BIGINT) AS visitors,
       CAST(count(*) FILTER (WHERE purchase OR add_to_cart) AS BIGINT) AS converted,
       count(*) FILTER (WHERE purchase OR add_to_cart) / CAST(count(*) AS DOUBLE) AS conversion_rate
FROM b GROUP BY country_group
"""

MEAN_EVENTS_BY_COUNTRY_SQL = f"""
WITH {_bucketed(BUILD_VISITOR_PROFILES_SQL, 'country', 10, 'country_group')},
m AS (SELECT country_group, CAST(count(*) AS BIGINT) AS visitors, avg(num_events) AS mean_num_events
      FROM b GROUP BY country_group)
SELECT *, CAST(row_number() OVER (ORDER BY mean_num_events DESC, country_group) AS INTEGER) AS rank FROM m
"""

TOP_BRANDS_SQL = f"""
WITH p AS ({BUILD_VISITOR_PROFILES_SQL}),
c AS (SELECT brand, CAST(count(*) AS BIGINT) AS visitors FROM p GROUP BY brand)
SELECT * FROM (
  SELECT brand, visitors, CAST(row_number() OVER (ORDER BY visitors DESC, brand) AS INTEGER) AS rank FROM c)
WHERE rank <= 15
"""

MEAN_EVENTS_BY_BRAND_SQL = f"""
WITH {_bucketed(BUILD_VISITOR_PROFILES_SQL, 'brand', 15, 'brand_group')}
SELECT brand_group, CAST(count(*) AS BIGINT) AS visitors, avg(num_events) AS mean_num_events
FROM b GROUP BY brand_group
"""

BUYER_DAYS_TO_LAST_EVENT_SQL = f"""
WITH p AS ({BUILD_VISITOR_PROFILES_SQL}),
m AS (SELECT country, CAST(count(*) AS BIGINT) AS buyers, avg(seconds_since_first_touch / 86400.0) AS mean_days
      FROM p WHERE purchase GROUP BY country)
SELECT *, CAST(row_number() OVER (ORDER BY mean_days DESC, country) AS INTEGER) AS rank FROM m
"""

_CANONICAL_PURCHASES = f"""
SELECT p.* REPLACE (coalesce(a.hotel_name, p.hotel_name) AS hotel_name)
FROM ({BUILD_PURCHASES_SQL}) p LEFT JOIN hotel_aliases a ON p.hotel_name = a.alias
"""

NIGHTLY_PRICE_BY_HOTEL_SQL = f"""
WITH p AS ({_CANONICAL_PURCHASES}),
q AS (SELECT *, CASE WHEN total_nights <> 0 THEN price / total_nights END AS ppn FROM p)
SELECT hotel_name, CAST(count(*) AS BIGINT) AS purchases, CAST(count(ppn) AS BIGINT) AS priced_nights_rows,
       avg(ppn) AS mean_price_per_night
FROM q WHERE hotel_name IS NOT NULL GROUP BY hotel_name
"""

PURCHASES_BY_HOTEL_SQL = f"""
WITH p AS ({_CANONICAL_PURCHASES}), n AS (SELECT * FROM p WHERE hotel_name IS NOT NULL)
SELECT hotel_name, CAST(count(*) AS BIGINT) AS purchases,
       count(*) / CAST((SELECT count(*) FROM n) AS DOUBLE) AS share
FROM n GROUP BY hotel_name
"""

FACTS_SQL = f"""
SELECT 'purchase' AS fact, check_in, check_out, event_date FROM ({BUILD_PURCHASES_SQL})
UNION ALL SELECT 'add_to_cart', check_in, check_out, event_date FROM ({BUILD_CART_ADDS_SQL})
UNION ALL SELECT 'no_availability', check_in, check_out, event_date FROM ({BUILD_NO_AVAILABILITY_SQL})
"""

MONTHLY_CHECKIN_DEMAND_SQL = f"""
SELECT fact, CAST(date_trunc('month', check_in) AS DATE) AS month,
       strftime(date_trunc('month', check_in), '%b %Y') AS month_label, CAST(count(*) AS BIGINT) AS rows
FROM ({FACTS_SQL}) WHERE check_in IS NOT NULL GROUP BY ALL
"""

DAILY_STAY_DEMAND_SQL = f"""
WITH s AS (
  SELECT fact, event_date, CAST(unnest(generate_series(check_in, check_out, INTERVAL 1 DAY)) AS DATE) AS day
  FROM ({FACTS_SQL})
  WHERE check_in IS NOT NULL AND check_out IS NOT NULL AND check_in <= check_out)
SELECT fact, day, CAST(count(*) AS BIGINT) AS stays FROM s
WHERE fact = 'purchase' OR event_date IS NULL OR day <> event_date
GROUP BY fact, day
"""

DEMAND_CALENDAR_SQL = f"""
WITH d AS ({DAILY_STAY_DEMAND_SQL}),
spine AS (
  SELECT f.fact, CAST(x.date AS DATE) AS date
  FROM (VALUES ('purchase'), ('add_to_cart'), ('no_availability')) f(fact),
       generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) x(date))
SELECT spine.fact, spine.date, CAST(month(spine.date) AS INTEGER) AS month,
       CAST(day(spine.date) AS INTEGER) AS day, CAST(isodow(spine.date) - 1 AS INTEGER) AS weekday,
       CAST((day(spine.date) - 1 + isodow(date_trunc('month', spine.date)) - 1) // 7 AS INTEGER) AS week_row,
       CAST(coalesce(d.stays, 0) AS BIGINT) AS stays
FROM spine LEFT JOIN d ON spine.fact = d.fact AND spine.date = d.day
"""

_METRICS = ("num_views", "num_events", "num_engagement", "num_scrolls", "seconds_since_first_touch")


def _box_sql(group: str) -> str:
    unions = " UNION ALL ".join(
        f"SELECT '{m}' AS metric, {group} AS g, CAST({m} AS DOUBLE) AS value FROM p" for m in _METRICS
    )
    return f"""
WITH p AS ({BUILD_VISITOR_PROFILES_SQL}),
l AS ({unions}),
q AS (SELECT metric, g, CAST(count(value) AS BIGINT) AS n,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3
      FROM l WHERE value IS NOT NULL GROUP BY metric, g),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.metric, f.g AS {group}, f.n, f.q1, f.median, f.q3,
       min(l.value) FILTER (WHERE l.value >= f.lo) AS whisker_low,
       max(l.value) FILTER (WHERE l.value <= f.hi) AS whisker_high,
       CAST(count(*) FILTER (WHERE l.value < f.lo OR l.value > f.hi) AS BIGINT) AS outliers
FROM f JOIN l ON f.metric = l.metric AND f.g = l.g
GROUP BY f.metric, f.g, f.n, f.q1, f.median, f.q3
"""


METRIC_BOX_STATS_SQL = _box_sql("purchase")
METRIC_BOX_STATS_BY_DEVICE_SQL = _box_sql("device_category")


def _profile_sql(source_sql: str, columns: list) -> str:
    parts = " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{name}' AS column_name, '{kind}' AS data_type, "
        f"CAST(count(*) AS BIGINT) AS total_rows, CAST(count({name}) AS BIGINT) AS non_null FROM t"
        for i, (name, kind) in enumerate(columns)
    )
    return f"WITH t AS ({source_sql}) SELECT CAST(position AS INTEGER) AS position, column_name, data_type, total_rows, non_null FROM ({parts})"


USER_TABLE_PROFILE_SQL = _profile_sql(
    BUILD_USERS_SQL,
    [("user_pseudo_id", "string"), ("city", "string"), ("country", "string"), ("device_category", "string"),
     ("brand", "string"), ("purchase", "boolean"), ("no_availability", "boolean"), ("refund", "boolean"),
     ("add_to_cart", "boolean"), ("num_views", "bigint"), ("num_events", "bigint"),
     ("num_engagement", "bigint"), ("num_scrolls", "bigint"), ("seconds_since_first_touch", "double"),
     ("first_event_date", "date"), ("last_event_date", "date")],
)
EVENT_TABLE_PROFILE_SQL = _profile_sql(
    "SELECT * FROM web_events",
    [("user_pseudo_id", "string"), ("event_name", "string"), ("event_params", "string"), ("device", "string"),
     ("geo", "string"), ("event_date", "string"), ("event_timestamp", "bigint"),
     ("user_first_touch_timestamp", "bigint"), ("items", "string")],
)
