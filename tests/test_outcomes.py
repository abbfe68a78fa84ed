"""Outcomes of failed searches and rooms shown, against plain Python over the raw export."""

import collections
import json
import os

import duckdb
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from staywise.operators import bookings
from staywise.plans import analytics, etl
from staywise.sources.export import open_export

FOLDERS = [f for f in ("sf0.001", "sf0.01", "odd") if os.path.isdir(data_dir(f))]


def plain(name):
    return None if name is None else name.replace("'", "").strip(" ")


def current_names(folder):
    rows = duckdb.sql(f"SELECT alias, hotel_name FROM '{folder}/hotel_aliases.parquet'").fetchall()
    return {plain(alias): plain(name) for alias, name in rows}


@pytest.mark.parametrize("folder", FOLDERS)
def test_each_failed_search_has_one_outcome(spark, folder):
    folder = data_dir(folder)
    names = current_names(folder)
    booked = collections.defaultdict(list)
    for r in etl.build_purchases(spark, folder).collect():
        booked[r["user_pseudo_id"]].append((r["event_timestamp"], names.get(plain(r["hotel_name"]), plain(r["hotel_name"]))))
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in etl.build_no_availability(spark, folder).collect():
        hotel = names.get(plain(r["hotel_name"]), plain(r["hotel_name"]))
        later = {name for at, name in booked[r["user_pseudo_id"]] if at > r["event_timestamp"]}
        if hotel is not None:
            want[hotel][0] += 1
            want[hotel][1 if hotel in later else 2 if later else 3] += 1
    found = {r[0]: list(r)[1:] for r in analytics.no_availability_outcomes(spark, folder).collect()}
    assert {hotel: row[:4] for hotel, row in found.items()} == dict(want)
    assert all(row[4] == row[3] / row[0] for row in found.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_rooms_are_counted_once_per_event(spark, folder):
    folder = data_dir(folder)
    ex = open_export(spark, folder)
    kinds = ("view_item_list", "view_item", "add_to_cart", "purchase")
    rows = ex.events.filter(F.col("event_name").isin(*kinds)).distinct()
    parsed = rows.select("event_name", "items", bookings.R.param_entries(bookings.R.parse_params(F.col("event_params"))).alias("_params"))
    named = bookings.current_hotels(bookings.with_hotel(parsed, ex.hotel_hosts), ex.hotel_aliases)
    want = collections.Counter()
    for r in named.select("event_name", "hotel_name", "items").collect():
        try:
            items = [[slot["v"] for slot in item["v"]["f"]] for item in json.loads(r["items"] or "null")["v"]]
        except (TypeError, ValueError):
            continue
        shown = items if r["event_name"] == "view_item_list" else items[:1]
        for room in {item[0] for item in shown if len(item) >= 10}:
            if r["hotel_name"] is not None and room is not None:
                want[r["hotel_name"], room, kinds.index(r["event_name"])] += 1
    found = collections.Counter()
    for r in analytics.room_conversion(spark, folder).collect():
        found.update({(r["hotel_name"], r["room_code"], i): n for i, n in enumerate(list(r)[2:6]) if n})
        assert r["booked_share"] == (r["booked"] / r["listed"] if r["listed"] else None)
    assert found == want
