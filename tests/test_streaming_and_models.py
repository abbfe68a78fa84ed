"""Streaming results equal the batch builders; model and explanation invariants.

The streaming tests cut a real export table into several files, the first
ones consumed before a restart and the rest after it.
"""

import collections
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir, spark_rows
from staywise import schemas
from staywise.operators import bookings, features, models, profiles
from staywise.sources.export import open_export, read_event_stream
from staywise.sources.store import scratch_store
from staywise.streaming import facts, profiles as stream_profiles


def _chunks(spark, folder, parts):
    """Write the odd export's events as ``parts`` files, in timestamp order."""
    src = open_export(spark, folder).events.withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("event_timestamp")))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in range(1, parts + 1):
        src.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(out, f"part{p}"))
    return out


def _stage(spark, chunks, n, target):
    """Copy the first ``n`` chunk folders' files into the streamed folder."""
    os.makedirs(target, exist_ok=True)
    for p in range(1, n + 1):
        src = os.path.join(chunks, f"part{p}")
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(target, f"p{p}-{name}")):
                with open(os.path.join(src, name), "rb") as a, open(os.path.join(target, f"p{p}-{name}"), "wb") as b:
                    b.write(a.read())


def _bag(df, cols):
    return collections.Counter(spark_rows(df, cols))


@pytest.fixture(scope="module")
def odd_folder():
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("odd tables not present")
    return folder


def test_stream_user_profiles_survives_restart(spark, odd_folder):
    chunks = _chunks(spark, odd_folder, 4)
    live = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "events")
    store = scratch_store(spark, "test_stream_users")
    checkpoint = os.path.join(store.root, "_checkpoint")
    _stage(spark, chunks, 2, live)
    stream_profiles.start(read_event_stream(spark, live, max_files_per_trigger=1), store, checkpoint).awaitTermination()
    _stage(spark, chunks, 4, live)
    stream_profiles.start(read_event_stream(spark, live, max_files_per_trigger=1), store, checkpoint).awaitTermination()
    got = stream_profiles.current_users(store)
    want = profiles.build_users(open_export(spark, odd_folder).events)
    assert _bag(got, schemas.USER_COLUMNS) == _bag(want, schemas.USER_COLUMNS)


def test_replayed_batch_changes_nothing(spark, odd_folder):
    events = open_export(spark, odd_folder).events
    store = scratch_store(spark, "test_replay")
    changed = stream_profiles.profile_stream(events)
    stream_profiles.upsert_batch(store, changed, 0)
    before = _bag(stream_profiles.current_users(store), schemas.USER_COLUMNS)
    stream_profiles.upsert_batch(store, changed, 0)
    assert _bag(stream_profiles.current_users(store), schemas.USER_COLUMNS) == before


def test_stream_booking_facts_equal_batch(spark, odd_folder):
    chunks = _chunks(spark, odd_folder, 3)
    live = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "events")
    store = scratch_store(spark, "test_stream_facts")
    checkpoint = os.path.join(store.root, "_checkpoint")
    hosts = open_export(spark, odd_folder).hotel_hosts
    _stage(spark, chunks, 1, live)
    facts.start(read_event_stream(spark, live, max_files_per_trigger=1), hosts, store, checkpoint).awaitTermination()
    _stage(spark, chunks, 3, live)
    facts.start(read_event_stream(spark, live, max_files_per_trigger=1), hosts, store, checkpoint).awaitTermination()
    got = facts.stacked_facts(store)
    want = bookings.booking_facts(open_export(spark, odd_folder).events, hosts)
    assert _bag(got, schemas.FACT_COLUMNS) == _bag(want, schemas.FACT_COLUMNS)


def _planted(spark, n=2000, seed=7):
    """Made-up conversion rows: conversion driven by num_events and one country."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        country = ["Aland", "Borduria", "Carpania"][i % 3]
        num_events = int(rng.poisson(8))
        logit = -7.5 + 0.6 * num_events + (2.5 if country == "Borduria" else 0.0)
        y = int(rng.random() < 1 / (1 + np.exp(-logit)))
        rows.append((f"v{i}", country, "mobile", "Acme", False, False, int(rng.poisson(3)), num_events,
                     int(rng.poisson(2)), int(rng.poisson(1)), float(rng.normal(1e5, 1e4)), y))
    return spark.createDataFrame(rows, "user_pseudo_id string, country string, device_category string, brand string, "
                                       "no_availability boolean, refund boolean, num_views long, num_events long, "
                                       "num_engagement long, num_scrolls long, seconds_since_first_touch double, "
                                       "conversion int")


def test_two_blobs_segment(spark):
    rng = np.random.default_rng(1)
    pts = np.vstack([rng.normal(0, 0.3, size=(200, 2)), rng.normal(8, 0.3, size=(200, 2))])
    df = spark.createDataFrame([(f"v{i}", [float(a), float(b)]) for i, (a, b) in enumerate(pts)],
                               "user_pseudo_id string, features array<double>")
    vec = models.to_vector(df)
    best = max(range(2, 5), key=lambda k: models.silhouette_and_cost(vec, k)[1])
    assert best == 2
    assigned = models.number_by_size(models.kmeans(2).fit(vec).transform(vec))
    got = {r["user_pseudo_id"]: r["cluster"] for r in assigned.collect()}
    assert len({got[f"v{i}"] for i in range(200)}) == 1
    assert len({got[f"v{i}"] for i in range(200, 400)}) == 1
    assert got["v0"] != got["v399"]


def test_later_batches_replace_the_rows_of_earlier_ones(spark, odd_folder):
    events = open_export(spark, odd_folder).events
    store = scratch_store(spark, "test_batches")
    stream_profiles.upsert_batch(store, stream_profiles.profile_stream(events.filter(F.col("event_timestamp") % 2 == 0)), 0)
    changed = stream_profiles.profile_stream(events)
    stream_profiles.upsert_batch(store, changed, 1)
    whole = _bag(changed.filter("key_events > 0"), schemas.USER_COLUMNS)
    assert _bag(stream_profiles.current_users(store), schemas.USER_COLUMNS) == whole
    stream_profiles.upsert_batch(store, changed.filter(F.col("user_pseudo_id") < "3"), 2)
    assert _bag(stream_profiles.current_users(store), schemas.USER_COLUMNS) == whole
