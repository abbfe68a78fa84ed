"""Forecasts, open carts and the monitoring of saved models: against SQL, against brute force and by their laws."""

import datetime as dt
import itertools
import os

import pytest
from conftest import assert_same_bag, data_dir
from pyspark.sql import functions as F

from staywise.operators import demand, forecast_sql
from staywise.plans import forecasts
from staywise.sources.export import open_export
from staywise.sources.store import SnapshotStore

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]
STAYS = "hotel_name string, check_in date, check_out date, event_timestamp long"
DAY = dt.timedelta(days=1)


def files(folder):
    return sorted(str(path) for path in folder.rglob("*.parquet"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_booked_stays_match_sql_and_are_never_above_the_forecast(spark, folder):
    found = forecasts.forecast_stays(spark, data_dir(folder))
    assert_same_bag(found, forecast_sql.BOOKED_STAYS_SQL, data_dir(folder), ["hotel_name", "day", "booked_stays"])
    assert found.filter("expected_stays >= booked_stays").count() == found.count()


def test_pick_up_is_what_past_days_gained_in_the_time_left(spark):
    run_date, horizon, learned = dt.date(2025, 6, 1), 9, 14
    stays = []
    for i in range(60):  # bookings made up for the test: two hotels, leads of 0 to 10 days, stays of 0 to 4 nights
        booked = run_date - (i % 30 - 3) * DAY
        check_in = booked + (i * 7 % 11) * DAY
        stays.append(("ab"[i % 3 == 0], check_in, check_in + (i % 5) * DAY, start_of(booked) + i))
    odd = [("a", None, run_date, 0), ("a", run_date, None, 0), ("a", run_date + DAY, run_date, 0), (None, run_date, run_date, 0), ("c", None, None, 0)]
    found = {(r[0], r[1]): r[2:] for r in demand.forecast_stays(spark.createDataFrame(stays + odd, STAYS), run_date, horizon, learned).collect()}
    known = [s for s in stays if s[3] < start_of(run_date)]
    for hotel, ahead in itertools.product("abc", range(horizon)):
        day = run_date + ahead * DAY
        booked = sum(s[0] == hotel and s[1] <= day <= s[2] for s in known)
        gained = sum(s[0] == hotel and s[1] <= past <= s[2] and start_of(past - ahead * DAY) <= s[3] < start_of(past + DAY)
                     for s in known for past in (run_date - back * DAY for back in range(1, learned + 1)))
        assert found[hotel, day] == (booked, pytest.approx(booked + gained / learned))
    assert len(found) == 3 * horizon


def start_of(day):
    return (day - dt.date(1970, 1, 1)).days * 86_400_000_000


@pytest.mark.parametrize("folder", FOLDERS)
def test_open_carts_match_sql_and_a_saved_model_is_used_again(spark, folder, tmp_path):
    first = forecasts.rank_open_carts(spark, data_dir(folder), model_dir=str(tmp_path))
    assert_same_bag(first, forecast_sql.OPEN_CARTS_SQL, data_dir(folder), ["user_pseudo_id", "event_timestamp"])
    rows = sorted(first.collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (-r["purchase_probability"], r["user_pseudo_id"]))
    trained = files(tmp_path)
    again = forecasts.rank_open_carts(spark, data_dir(folder), model_dir=str(tmp_path))
    assert sorted(again.collect(), key=lambda r: r["rank"]) == rows and files(tmp_path) == trained


def test_forecast_covers_every_known_visitor_and_ignores_later_events(spark, tmp_path):
    run_date = dt.date(2025, 9, 1)
    ex = open_export(spark, data_dir("sf0.001"))
    store = str(tmp_path / "store")
    whole = {r[0]: r[1] for r in forecasts.forecast_conversions(spark, data_dir("sf0.001"), run_date, store_dir=store).collect()}
    past = ex.events.filter(F.col("event_timestamp") < start_of(run_date))
    assert set(whole) == {r[0] for r in past.filter("user_pseudo_id IS NOT NULL").select("user_pseudo_id").distinct().collect()}
    past.write.parquet(str(tmp_path / "export" / "web_events.parquet"))
    assert {r[0]: pytest.approx(r[1], rel=1e-3, abs=1e-6) for r in forecasts.forecast_conversions(spark, str(tmp_path / "export"), run_date).collect()} == whole
    quality = SnapshotStore(spark, store).latest(at_label="forecast_conversions").read("test_quality").first()
    assert quality["snapshot_date"] == dt.date(2025, 8, 1) and 0 <= quality["brier"] <= 1


def test_without_any_conversion_nobody_is_expected_to_convert(spark, tmp_path):
    quiet = open_export(spark, data_dir("sf0.001")).events.filter("event_name NOT IN ('purchase', 'add_to_cart')")
    quiet.write.parquet(str(tmp_path / "web_events.parquet"))
    chances = forecasts.forecast_conversions(spark, str(tmp_path), dt.date(2025, 6, 1))
    assert {r[0] for r in chances.select("conversion_probability").distinct().collect()} == {0.0}


def test_monitoring_needs_a_saved_model_and_trains_none(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no conversion model"):
        forecasts.monitor_saved_model(spark, data_dir("sf0.001"), str(tmp_path))
    forecasts.save_model_of_early_visitors(spark, data_dir("sf0.001"), str(tmp_path))
    trained = files(tmp_path)
    first, again = (sorted(forecasts.monitor_saved_model(spark, data_dir("sf0.001"), str(tmp_path)).collect()) for _ in range(2))
    assert first == again and files(tmp_path) == trained
    assert all(r["month"] >= dt.date(2025, 7, 1) and r["month"].day == 1 and r["conversions"] <= r["visitors"] for r in first)
