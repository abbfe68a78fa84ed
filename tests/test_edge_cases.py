"""Hand-derived answers on small event tables built here.

All visitors, hosts and hotel names below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from staywise import schemas
from staywise.operators import bookings, datasets, events, features, profiles, reports

DAY_US = 86_400_000_000


def rec(*values):
    return json.dumps({"v": {"f": [{"v": v} for v in values]}})


def params(*entries):
    return json.dumps({"v": [{"v": {"f": [{"v": k}, {"v": {"f": [{"v": s} for s in slots]}}]}}
                             for k, slots in entries]})


def items(*records):
    return json.dumps({"v": [{"v": {"f": [{"v": x} for x in r]}} for r in records]})


def item(code="R1", name="Double", occ="2-0", check_in="2025-03-10", check_out="2025-03-13", price="300.0"):
    return [code, name, None, None, None, occ, check_in, check_out, None, price]


def at(day: dt.date, hour: int = 12) -> int:
    return (day - dt.date(1970, 1, 1)).days * DAY_US + hour * 3_600_000_000


def event(user="u1", name="page_view", ts=None, first=None, geo=None, device=None, prm=None, itm=None,
          date_text=None):
    ts = ts if ts is not None else at(dt.date(2025, 3, 1))
    day = dt.date(1970, 1, 1) + dt.timedelta(microseconds=ts)
    return (user, name, prm if prm is not None else params(), device, geo,
            date_text or day.strftime("%Y%m%d"), ts, first, itm if itm is not None else json.dumps({"v": []}))


def table(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_EVENTS)


def hosts(spark):
    return spark.createDataFrame([("booking.h1.example", "Hotel One"), ("booking.h2.example", "Hotel Two")],
                                 schemas.HOTEL_HOSTS)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_seconds_since_first_touch_floors_each_time(spark):
    df = table(spark, [event(ts=2_000_100, first=1_000_900), event(user="u2", ts=2_000_100, first=None)])
    got = {r["user_pseudo_id"]: r["seconds_since_first_touch"] for r in events.with_row_fields(df).collect()}
    assert got == {"u1": 1.0, "u2": 0.0}


def test_activity_counters(spark):
    rows = [event(name=n) for n in ("page_view", "page_view", "scroll", "purchase", None)]
    e = one(events.enrich_events(table(spark, rows)).select("num_views", "num_scrolls", "num_events").distinct())
    assert (e["num_views"], e["num_scrolls"], e["num_events"]) == (2, 1, 4)


def test_dominant_values_and_unknowns(spark):
    rows = [
        event(name="purchase", geo=rec("A", "PT"), device=rec(None, None)),
        event(geo=rec("A", "ES"), device=rec(None, None)),
        event(geo=rec("A", None), device=rec("mobile", "Acme")),
    ]
    u = one(profiles.build_users(table(spark, rows)))
    assert u["country"] == "ES"  # PT and ES tie; the smaller wins
    assert u["brand"] == "Unknown"  # null brands become 'Unknown' first and win
    assert u["device_category"] == "mobile"  # null devices cannot win


def test_device_text_none_becomes_unknown(spark):
    rows = [event(name="purchase", device=rec("None", "B")), event(device=rec("None", "B")),
            event(device=rec("desktop", "B"))]
    assert one(profiles.build_users(table(spark, rows)))["device_category"] == "Unknown"


def test_city_blank_mode_falls_back_to_earliest(spark):
    cities = ["", "", "", "Vigo", "Faro", "Faro"]
    rows = [event(name="purchase" if i == 0 else "page_view", ts=at(dt.date(2025, 3, 1)) + i,
                  geo=rec(c, "ES")) for i, c in enumerate(cities)]
    assert one(profiles.build_users(table(spark, rows)))["city"] == "Vigo"
    only_blank = [event(name="purchase", geo=rec("", "ES")), event(geo=rec(None, "ES"))]
    assert one(profiles.build_users(table(spark, only_blank)))["city"] == "Unknown"


def test_unreadable_geo_gives_nulls_for_that_record_only(spark):
    rows = [event(name="purchase", geo='{"v":{"f":[{"v":"Por', device=rec("mobile", "Acme"))]
    r = one(events.with_row_fields(table(spark, rows)))
    assert r["city"] is None and r["country"] is None and r["brand"] == "Acme"


def test_parameter_values(spark):
    prm = params(("hotelName", ["Old", None, None, None]), ("hotelName", ["New", None, None, None]),
                 ("room1_occupancy", ["2-0", "2", None, None]), ("checkinDate", [None, None, None, None]),
                 ("page_location", ["https://booking.h1.example/r", None, None, None]))
    rows = [event(name="no_availability", prm=prm)]
    r = one(bookings.build_no_availability(table(spark, rows), hosts(spark)))
    assert r["hotel_name"] == "New"  # the last repeated key wins
    assert r["occupancy"] == "2-0, 2"  # filled slots joined
    assert r["check_in"] is None  # all slots null


def test_list_marks_are_removed(spark):
    prm = params(("hotelName", ["[Puerta d'Oro]", None, None, None]))
    r = one(bookings.build_no_availability(table(spark, [event(name="no_availability", prm=prm)]), hosts(spark)))
    assert r["hotel_name"] == "Puerta dOro"


def test_items_and_price_filter(spark):
    nine = item()[:9]
    rows = [
        event(name="purchase", itm=json.dumps({"v": []})),
        event(name="purchase", itm='{"v":[{"v":{"f":[{"v":"R1"'),
        event(name="purchase", itm=items(nine)),
        event(name="purchase", itm=items(item(code="A"), item(code="B"))),
        event(name="add_to_cart", itm=items(nine)),
    ]
    df = table(spark, rows)
    purchases = bookings.build_purchases(df, hosts(spark)).collect()
    assert [r["room_code"] for r in purchases] == ["A"]  # unusable items have no price and drop out
    assert purchases[0]["price"] == 300.0 and purchases[0]["total_nights"] == 3
    carts = bookings.build_cart_adds(df, hosts(spark)).collect()
    assert len(carts) == 1 and carts[0]["room_code"] is None  # kept, all item fields null


def test_hotel_from_host(spark):
    def prm(url):
        return params(("page_location", [url, None, None, None]))

    rows = [
        event(name="purchase", prm=prm("https://booking.h1.example/r?x=1"), itm=items(item())),
        event(user="u2", name="purchase", prm=prm("https://unknown.example/r"), itm=items(item())),
        event(user="u3", name="purchase", prm=prm("https://booking.h1.example:8443/r"), itm=items(item())),
    ]
    got = {r["user_pseudo_id"]: r["hotel_name"] for r in bookings.build_purchases(table(spark, rows), hosts(spark)).collect()}
    assert got == {"u1": "Hotel One", "u2": None, "u3": None}


def test_lenient_cart_dates(spark):
    texts = ["03/04/2025", "2025-04-03", "04/25/2025", "n/a", "3.4.2025", "3-4-2025", ""]
    rows = [event(user=f"u{i}", name="add_to_cart", itm=items(item(check_in=t))) for i, t in enumerate(texts)]
    got = {r["user_pseudo_id"]: r["check_in"] for r in bookings.build_cart_adds(table(spark, rows), hosts(spark)).collect()}
    april3, april25 = dt.date(2025, 4, 3), dt.date(2025, 4, 25)
    assert got == {"u0": april3, "u1": april3, "u2": april25, "u3": None, "u4": april3, "u5": april3, "u6": None}


def test_strict_purchase_dates(spark):
    rows = [event(name="purchase", itm=items(item(check_in="03/04/2025")))]
    assert one(bookings.build_purchases(table(spark, rows), hosts(spark)))["check_in"] is None


def test_nightly_price(spark):
    df = spark.createDataFrame([("H", 300.0, 3), ("H", 100.0, 0)], "hotel_name string, price double, total_nights int")
    r = one(reports.nightly_price_by_hotel(df))
    assert (r["purchases"], r["priced_nights_rows"], r["mean_price_per_night"]) == (2, 1, 100.0)


def test_bucket_top_n_puts_nulls_in_other(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    got = {r["c"]: r["rows"] for r in reports.frequency(reports.bucket_top_n(df, "c", 1), "c").collect()}
    assert got == {"a": 2, "Other": 2}


def test_daily_demand_skips_event_day_for_carts(spark):
    rows = [("purchase", dt.date(2025, 3, 10), dt.date(2025, 3, 12), dt.date(2025, 3, 11)),
            ("add_to_cart", dt.date(2025, 3, 10), dt.date(2025, 3, 12), dt.date(2025, 3, 11)),
            ("no_availability", dt.date(2025, 3, 12), dt.date(2025, 3, 10), dt.date(2025, 3, 1))]
    facts = spark.createDataFrame(rows, "fact string, check_in date, check_out date, event_date date")
    got = sorted((r["fact"], r["day"].day, r["stays"]) for r in reports.daily_stay_demand(facts).collect())
    assert got == [("add_to_cart", 10, 1), ("add_to_cart", 12, 1),
                   ("purchase", 10, 1), ("purchase", 11, 1), ("purchase", 12, 1)]


def test_demand_calendar_layout(spark):
    daily = spark.createDataFrame([("purchase", dt.date(2025, 3, 10), 2)], "fact string, day date, stays long")
    cal = reports.demand_calendar(daily, 2025, ("purchase",))
    assert cal.count() == 365
    d = one(cal.filter(F.col("date") == F.lit(dt.date(2025, 3, 10))))
    # 1 March 2025 is a Saturday (weekday 5), so 10 March (Monday) sits in week row 2.
    assert (d["weekday"], d["week_row"], d["stays"]) == (0, 2, 2)
    assert one(cal.filter(F.col("date") == F.lit(dt.date(2025, 3, 11))))["stays"] == 0


def test_cohort_excludes_non_key_and_anonymous(spark):
    rows = [event(user="viewer"), event(user=None, name="purchase"), event(user="buyer", name="refund"),
            event(user="buyer")]
    users = {r["user_pseudo_id"] for r in events.cohort_events(table(spark, rows)).collect()}
    assert users == {"buyer"}


def test_first_purchase_beats_earlier_cart(spark):
    d1, d2, d3 = (at(dt.date(2025, 3, d)) for d in (1, 2, 3))
    rows = [event(name="add_to_cart", ts=d1, itm=items(item(code="C"))),
            event(name="purchase", ts=d2, itm=items(item(code="P2"))),
            event(name="purchase", ts=d3, itm=items(item(code="P3")))]
    df = table(spark, rows)
    h = hosts(spark)
    aliases = spark.createDataFrame([], schemas.HOTEL_ALIASES)
    r = one(datasets.cart_completion_dataset(bookings.build_purchases(df, h), bookings.build_cart_adds(df, h),
                                             profiles.build_users(df), aliases))
    assert (r["room_code"], r["purchase"]) == ("P2", 1)


def test_standardize_population(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "user_pseudo_id string, x double")
    enc = features.fit_encoding(df, features.FeatureSpec(categorical=(), numeric=("x",)))
    got = {r["user_pseudo_id"]: r["value"] for r in enc.long_form(df, "user_pseudo_id").collect()}
    assert got == {"a": -1.0, "b": 1.0}


def test_one_hot_unseen_and_drop_first(spark):
    train = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", None)], "user_pseudo_id string, c string")
    enc = features.fit_encoding(train, features.FeatureSpec(categorical=("c",), numeric=(), drop_first=True))
    assert enc.names() == ["c=y"]
    new = spark.createDataFrame([("d", "z"), ("e", "y")], "user_pseudo_id string, c string")
    got = {r["user_pseudo_id"]: r["value"] for r in enc.long_form(new, "user_pseudo_id").collect()}
    assert got == {"d": 0.0, "e": 1.0}


def _refresh_events(spark, extra_yesterday=True):
    run_date = dt.date(2025, 7, 1)
    old = at(dt.date(2025, 6, 10))
    yesterday = at(dt.date(2025, 6, 30))
    rows = [event(user="u1", name="purchase", ts=old, itm=items(item(code="OLD"))),
            event(user="u2", name="purchase", ts=old, itm=items(item(code="KEEP")))]
    if extra_yesterday:
        rows.append(event(user="u1", name="purchase", ts=yesterday, itm=items(item(code="NEW"))))
    rows.append(event(user="u2", name="page_view", ts=yesterday))
    return table(spark, rows), run_date


def test_quarantine(spark):
    rows = [event(geo='{"v":{"f":[{"v":"Por'), event(user="u2")]
    parsed = events.ingest(table(spark, rows))
    bad = {r["user_pseudo_id"]: list(r["failed_columns"]) for r in parsed.collect()}
    assert bad == {"u1": ["geo"], "u2": []}


def test_impute_mean_fills_gaps_only(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3.0)], "k string, x double")
    got = {r["k"]: r["x"] for r in datasets.impute_mean(df, "x").collect()}
    assert got == {"a": 1.0, "b": 2.0, "c": 3.0}
