"""A store that daily runs continue, hotel reports, session funnels and wide encodings."""

import datetime as dt
import os

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from staywise import schemas
from staywise.operators import bookings, events, features, models, reports, sessions, stats
from staywise.sources.export import open_export
from staywise.sources.store import  written
from test_edge_cases import event, params, table


def test_hot_visitor_is_split_in_the_cohort_join(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.files.openCostInBytes": "64m",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = written(open_export(spark, data_dir("sf0.01")).events.repartition(16), "many_files")
        for job in (events.cohort_events, events.enrich_events):
            joined = job(rows)
            joined.collect()
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_six_thousand_brands_are_encoded_trained_and_scored(spark):
    rows = spark.range(12_000).select(
        F.col("id").cast("string").alias("user_pseudo_id"), F.concat(F.lit("b"), F.col("id") % 6000).alias("brand"),
        (F.col("id") % 7).cast("double").alias("num_views"), (F.col("id") % 7 > 3).cast("int").alias("conversion"),
        F.lit(1.0).alias("weight"))
    spec = features.FeatureSpec(categorical=("brand",), numeric=("num_views",))
    fitted = models.fit_with_encoding(rows, spec, models.logistic(12_000), "conversion")
    assert len(fitted.encoding.names()) == 6001
    vector = fitted.transform(rows.limit(1)).first()["features"]
    assert vector.size == 6001 and vector.numNonzeros() == 2
    one = fitted.encoding.long_form(rows.filter("user_pseudo_id = '5'"), "user_pseudo_id")
    assert [r["feature"] for r in one.filter("value = 1").collect()] == ["brand=b5"]


def test_polynomial_terms(spark):
    row = spark.createDataFrame([("u", 2.0, 3.0)], "u string, b double, a double")
    encoding = features.fit_encoding(row, features.FeatureSpec(categorical=(), numeric=("b", "a"), scale=False))
    terms = {r["term"]: r["value"] for r in features.polynomial_long_form(encoding, row, "u").collect()}
    assert terms == {"a": 3, "b": 2, "a^2": 9, "b^2": 4, "a*b": 6}


def test_polynomial_terms_of_a_small_table_are_spread_over_tasks(spark):
    rows = spark.range(100, numPartitions=1).selectExpr("CAST(id AS string) AS u", "CAST(id AS double) AS a")
    encoding = features.fit_encoding(rows, features.FeatureSpec(categorical=(), numeric=("a",), scale=False))
    terms = features.polynomial_long_form(encoding, rows, "u")
    assert terms.groupBy(F.spark_partition_id()).count().count() > 1
    assert terms.filter("term = 'a^2'").count() == 100 and terms.count() == 200


def test_only_dependent_features_lack_an_inflation_factor(spark):
    rows = spark.createDataFrame([(float(i), 2.0 * i, float(i * i % 7)) for i in range(40)], "a double, b double, c double")
    found = {r["feature"]: r["vif"] for r in stats.variance_inflation(rows, {"s": ["a", "b", "c"]}).collect()}
    assert found["a"] is None and found["b"] is None
    assert found["c"] == pytest.approx(1 / (1 - rows.agg(F.corr("a", "c")).first()[0] ** 2))


@pytest.mark.parametrize("t,df,p", [(1.0, 1, 0.5), (0.0, 5, 1.0), (2.0, 2, 0.1835034), (1.959964, 10**9, 0.05)])
def test_two_sided_p(t, df, p):
    assert stats.t_two_sided_p(t, df) == pytest.approx(p, abs=1e-6)


def test_lead_times_and_refund_rates(spark):
    day = dt.date(2025, 5, 1)
    stays = spark.createDataFrame(
        [("L'Old ", day, 1), ("New", day, 2), ("New", day, 4), ("New", None, None), (None, day, 3)],
        "hotel_name string, check_in date, days_to_check_in int")
    aliases = spark.createDataFrame([("L'Old", "New")], schemas.HOTEL_ALIASES)
    current = bookings.current_hotels(stays, aliases)
    row = reports.stay_lead_time(current).collect()
    assert [tuple(r) for r in row] == [("New", day, 3, pytest.approx(7 / 3), 1, 1.5, 2.0, 3.0, 4)]
    refunds = spark.createDataFrame([("New",), ("Other",), (None,)], "hotel_name string")
    rates = {r["hotel_name"]: tuple(r)[1:] for r in reports.refund_rate(current, refunds).collect()}
    assert rates == {"New": (4, 1, 0.25), "Other": (0, 1, None)}


def test_sessions_reach_steps_in_order(spark):
    def row(user, name, ts, session="7"):
        return event(user=user, name=name, ts=ts, prm=params(("ga_session_id", session)))

    rows = table(spark, [
        row("a", "page_view", 1), row("a", "page_view", 9), row("a", "add_to_cart", 1), row("a", "purchase", 5),
        row("b", "add_to_cart", 1), row("b", "page_view", 2), row("b", "purchase", 3),
        row("c", "page_view", 1), row("c", "page_view", 1), row(None, "page_view", 1), event(user="d", name="page_view", ts=1),
    ])
    steps = spark.createDataFrame([(1, "page_view"), (2, "add_to_cart"), (5, "purchase")], "step_no bigint, event_name string")
    found = [tuple(r) for r in sessions.session_funnel(rows, steps).orderBy("step_no").collect()]
    assert found == [(1, "page_view", 3, 3, None), (2, "add_to_cart", 2, 1, pytest.approx(1 / 3)), (5, "purchase", 2, 1, 1.0)]
