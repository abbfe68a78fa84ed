"""Export-folder jobs that look ahead: who will book, which carts to save, how full the hotels will be.

Each job leaves its tables, and the model if it has one, as a committed snapshot:
in the folder that it is given, or else in a new one under the shared
checkpoint folder.  Events from the run date on never count.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bookings, datasets, demand, metrics, models, profiles, sampling
from ..operators import features as FE
from ..operators.events import USER, events_before
from ..operators.ordering import global_rank
from ..sources.export import open_export
from ..sources.store import SnapshotStore, scratch_store, shared_root, written
from .modeling import LABEL, fit_cart_completion, fit_conversion, save_model, saved_model

SOON = "converts_in_30_days"
MONTHS = tuple(dt.date(2025, month, 1) for month in range(2, 13))


def _store(spark: SparkSession, name: str, store_dir: Optional[str]) -> SnapshotStore:
    return SnapshotStore(spark, store_dir, name) if store_dir else scratch_store(spark, name)


# ------------------------------------------------------------------ monitoring

def _visitors_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.conversion_dataset(profiles.build_visitor_profiles(open_export(spark, data_dir).events)).filter("first_event_date IS NOT NULL")


def save_model_of_early_visitors(spark: SparkSession, data_dir: str, model_dir: str, cutoff: dt.date = dt.date(2025, 7, 1)) -> None:
    """Fit the conversion model on visitors first seen before ``cutoff`` and save it in ``model_dir``."""
    early = written(_visitors_by_date(spark, data_dir).filter(F.col("first_event_date") < F.lit(cutoff)), "early_visitors")
    split = written(sampling.stratified_split(early, LABEL, USER, 0.3, models.SEED), "split")
    save_model(spark, model_dir, LABEL, fit_conversion(split.filter("split = 'train'")).model)


def monitor_saved_model(spark: SparkSession, data_dir: str, model_dir: Optional[str] = None, cutoff: dt.date = dt.date(2025, 7, 1),
                        store_dir: Optional[str] = None) -> DataFrame:
    """How well a saved conversion model ranks and predicts the visitors first seen in each month from ``cutoff`` on.

    With ``model_dir`` nothing is trained: the model saved there is used, and its
    absence is an error.  Otherwise one is first fitted on the earlier visitors.
    The scored visitors are published as table ``scored``.
    """
    if model_dir is None:
        model_dir = os.path.join(shared_root(spark), "staywise", "monitored_model", uuid.uuid4().hex)
        save_model_of_early_visitors(spark, data_dir, model_dir, cutoff)
    model = saved_model(spark, model_dir, LABEL)
    if model is None:
        raise FileNotFoundError(f"no conversion model is saved in {model_dir}")
    new = _visitors_by_date(spark, data_dir).filter(F.col("first_event_date") >= F.lit(cutoff))
    snapshot = _store(spark, "monitoring", store_dir).begin("monitor_saved_model")
    scored = snapshot.write("scored", models.conversion_probability(model, new).select(
        USER, F.trunc("first_event_date", "MM").alias("month"), F.col(LABEL).alias("label"), F.col("conversion_probability").alias("probability")))
    snapshot.commit()
    return metrics.quality_by(scored, "month").withColumnsRenamed({"rows": "visitors", "positives": "conversions"})


# ------------------------------------------------------------------ visitors

def _fit_soon(rows: DataFrame) -> models.FittedModel:
    """Logistic regression without weights, so that probabilities keep the real share of conversions.

    If all rows have one label, it gives that label with certainty.
    """
    spec = FE.FeatureSpec(numeric=datasets.SNAPSHOT_NUMERIC)
    return models.fit_with_encoding(rows, spec, models.logistic(rows.count(), weight_col=None, label=SOON), SOON)


def forecast_conversions(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2025, 12, 1),
                         snapshots: Sequence[dt.date] = MONTHS, store_dir: Optional[str] = None) -> DataFrame:
    """Every known visitor's chance to buy or cart within 30 days from ``run_date``.

    It learns from earlier ``snapshots`` whose 30 days are over.  The latest of
    them first tests a model fitted on those before it.  Published: the model, and
    tables ``forecasts``, ``tested`` and ``test_quality``.
    """
    month = dt.timedelta(days=30)
    past = sorted(day for day in snapshots if day + month <= run_date)
    if not past:
        raise ValueError(f"no snapshot is at least 30 days before {run_date}")
    events = events_before(open_export(spark, data_dir).events, run_date)
    rows = written(datasets.snapshot_features(datasets.visitor_snapshots(events, [*past, run_date])), "snapshots")
    day = F.col("snapshot_date")
    known, now = rows.filter(day < F.lit(run_date)), rows.filter(day == F.lit(run_date))
    if known.isEmpty():
        raise ValueError("no visitor is known early enough to learn from")
    store = _store(spark, "conversion_forecast", store_dir)
    snapshot = store.begin("forecast_conversions")
    before = known.filter(day <= F.lit(past[-1] - month))
    if not before.isEmpty():
        tested = models.scored_rows(_fit_soon(before).transform(known.filter(day == F.lit(past[-1]))), SOON)
        tested = snapshot.write("tested", tested.withColumn("snapshot_date", F.lit(past[-1])))
        snapshot.write("test_quality", metrics.quality_by(tested, "snapshot_date"))
    model = save_model(spark, os.path.join(store.root, "model"), SOON, _fit_soon(known).model)
    forecasts = snapshot.write("forecasts", models.conversion_probability(model, now).select(USER, "conversion_probability"))
    snapshot.commit()
    return forecasts


def rank_open_carts(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2025, 12, 1), model_dir: Optional[str] = None,
                    store_dir: Optional[str] = None) -> DataFrame:
    """Visitors whose cart for a coming stay is still open, the likeliest buyers first.

    The model in ``model_dir`` is used; if there is none, one is trained on what
    was known before ``run_date`` and saved there.
    """
    ex = open_export(spark, data_dir)
    events = events_before(ex.events, run_date)
    carts = written(bookings.build_cart_adds(events, ex.hotel_hosts), "cart_adds")
    users = written(profiles.build_users(events), "users")
    store = _store(spark, "open_carts", store_dir)
    model_dir = model_dir or os.path.join(store.root, "model")
    model = saved_model(spark, model_dir, "cart_completion")
    if model is None:
        purchases = bookings.build_purchases(events, ex.hotel_hosts)
        table = written(datasets.cart_completion_dataset(purchases, carts, users, ex.hotel_aliases), "cart_completion")
        split = written(sampling.stratified_split(table, "purchase", USER, 0.3, models.SEED), "split")
        model = save_model(spark, model_dir, "cart_completion", fit_cart_completion(split.filter("split = 'train'")).model)
    left = bookings.canonical_hotels(datasets.open_carts(carts, events, run_date), ex.hotel_aliases)
    profile = users.select(USER, "country", "brand", "num_views", "num_events", "num_engagement", "num_scrolls")
    scored = models.conversion_probability(model, left.join(profile, USER, "left")).select(
        USER, "hotel_name", "room_name", "check_in", "check_out", "event_timestamp", F.col("conversion_probability").alias("purchase_probability"))
    snapshot = store.begin("rank_open_carts")
    ranked = snapshot.write("open_carts", global_rank(scored, [F.col("purchase_probability").desc(), F.col(USER)]))
    snapshot.commit()
    return ranked


# ------------------------------------------------------------------ hotels

def forecast_stays(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2025, 10, 1), days: int = 60,
                   store_dir: Optional[str] = None) -> DataFrame:
    """Booked and expected stays of each hotel on each of the coming ``days``.

    Published: table ``forecast``, and ``test_errors`` with the errors of a
    forecast made ``days`` days earlier beside those of its booked stays alone.
    """
    ex = open_export(spark, data_dir)
    known = events_before(ex.events, run_date).filter("event_name = 'purchase'")
    stays = written(bookings.priced_stays(known, ex.hotel_hosts, ex.hotel_aliases), "stays")
    snapshot = _store(spark, "stay_forecast", store_dir).begin("forecast_stays")
    snapshot.write("test_errors", demand.forecast_errors(stays, run_date, days))
    forecast = snapshot.write("forecast", demand.forecast_stays(stays, run_date, days))
    snapshot.commit()
    return forecast
