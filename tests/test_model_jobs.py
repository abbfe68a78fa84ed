"""Every model job runs on a small export and keeps the laws of its result."""

import datetime as dt

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from staywise.operators import profiles, sampling
from staywise.plans import analytics, modeling
from staywise.sources.export import open_export


@pytest.fixture(scope="module")
def export():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def visitors(spark, export):
    return profiles.build_visitor_profiles(open_export(spark, export).events).cache()


def metrics_of(rows):
    return {r["metric"]: r["value"] for r in rows}


def test_both_logistic_variants_and_their_coefficients(spark, export):
    rows = modeling.fit_logistic(spark, export).collect()
    assert {r["variant"] for r in rows} == {"full", "reduced"}
    ranks = modeling.rank_coefficients(spark, export).collect()
    for variant in ("full", "reduced"):
        own = sorted((r["rank"], abs(r["coefficient"]), r["feature"]) for r in ranks if r["variant"] == variant)
        assert [r[0] for r in own] == list(range(1, len(own) + 1)) and len(own) <= 50
        assert [r[1] for r in own] == sorted((r[1] for r in own), reverse=True)
    assert not any(r["feature"] == "num_views" for r in ranks if r["variant"] == "reduced")


def test_cross_validation_gives_four_means_with_their_spread(spark, export):
    found = {r["metric"]: r for r in modeling.cross_validate(spark, export).collect()}
    assert set(found) == {"accuracy", "precision", "recall", "f1"}
    assert all(0 <= r["mean"] <= 1 and 0 <= r["std"] <= 0.5 for r in found.values())


def test_every_stored_user_is_scored_and_no_buyer_is_a_lead(spark, export, visitors):
    scores = modeling.score_users(spark, export)
    users = profiles.build_users(open_export(spark, export).events)
    assert scores.count() == users.count() == scores.join(users, "user_pseudo_id").count()
    leads = modeling.rank_leads(spark, export)
    buyers = visitors.filter("purchase or add_to_cart")
    assert leads.join(buyers, "user_pseudo_id").isEmpty()
    assert leads.count() == visitors.count() - buyers.count()
    ranks = [r["rank"] for r in leads.orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_segments_cover_all_visitors_and_their_reports_agree(spark, export, visitors):
    sizes = {r["cluster"]: r["count"] for r in modeling.segment_users(spark, export).groupBy("cluster").count().collect()}
    assert sum(sizes.values()) == visitors.count() and len(sizes) == 2
    mix = modeling.segment_category_mix(spark, export).groupBy("cluster", "column_name").agg(F.sum("share").alias("s"), F.sum("visitors").alias("n")).collect()
    assert all(r["s"] == pytest.approx(1) and r["n"] == sizes[r["cluster"]] for r in mix)
    rates = modeling.segment_conversion_rate(spark, export).collect()
    assert {r["cluster"]: r["visitors"] for r in rates} == sizes
    assert sum(r["converted"] for r in rates) == visitors.filter("purchase or add_to_cart").count()
    for r in modeling.segment_profile(spark, export).collect():
        assert r["count"] <= sizes[r["cluster"]]
        assert r["count"] == 0 or r["min"] <= r["q25"] <= r["q50"] <= r["q75"] <= r["max"]


def test_more_clusters_cost_less(spark, export):
    rows = {r["k"]: r for r in modeling.choose_k(spark, export).collect()}
    assert sorted(rows) == list(range(2, 11))
    assert rows[10]["inertia"] < rows[2]["inertia"]
    assert all(-1 <= r["silhouette"] <= 1 for r in rows.values())


def test_feature_ranking_is_the_mean_of_the_row_explanations(spark, export):
    means = {r["feature"]: r["m"] for r in modeling.explain_rows(spark, export).groupBy("feature").agg(F.avg(F.abs("contribution")).alias("m")).collect()}
    summary = modeling.explain_summary(spark, export)
    value = next(c for c in summary.columns if c.startswith("mean"))
    for r in summary.collect():
        assert r[value] == pytest.approx(means[r["feature"]])


def test_approximate_quantiles_are_close_to_exact_ones(spark, export):
    exact = {(r["metric"], r["purchase"]): r for r in analytics.metric_box_stats(spark, export).collect()}
    for r in analytics.approx_metric_quantiles(spark, export).collect():
        assert exact[r["metric"], r["purchase"]]["q1"] - 1 <= r["median"] <= exact[r["metric"], r["purchase"]]["q3"] + 1


def test_neighbours_are_exact_among_many_equal_vectors(spark):
    rng = np.random.default_rng(0)
    points = np.concatenate([rng.integers(0, 3, (300, 4)), rng.normal(size=(200, 4)) * [1000, 1, 1, 1], np.zeros((150, 4))])
    rows = [(f"k{i:04d}", [float(x) for x in p]) for i, p in enumerate(points)]
    found = sampling.nearest_minority_neighbours(spark.createDataFrame(rows, "user_pseudo_id string, features array<double>"), "user_pseudo_id", "features").toPandas()
    near = found.groupby("user_pseudo_id").neighbour.apply(lambda names: [int(name[1:]) for name in names])
    for i, p in enumerate(points):
        distance = np.sqrt(((points - p) ** 2).sum(1))
        distance[i] = np.inf
        own = near[f"k{i:04d}"]
        assert len(set(own)) == 5
        np.testing.assert_allclose(np.sort(distance[own]), np.sort(distance)[:5])
