"""Hand-derived values for statistics, sampling and evaluation metrics."""

import math

import pytest
from pyspark.sql import functions as F

from staywise.operators import metrics, sampling, stats


def scored(spark, rows):
    return spark.createDataFrame(rows, "label int, probability double, prediction int")


def test_ttest_pooled(spark):
    df = spark.createDataFrame([(True, 5.0), (True, 7.0), (True, 9.0), (False, 1.0), (False, 2.0),
                                (False, 6.0), (False, 3.0)], "g boolean, x double")
    r = stats.two_sample_ttest(df, "g", ["x"]).first()
    assert r["n1"] == 3 and r["n0"] == 4 and r["df"] == 5
    assert r["t"] == pytest.approx(2.49675, abs=1e-5)
    assert r["p_value"] == pytest.approx(0.05471, abs=1e-5)
    assert r["significant"] is False


def test_ttest_small_group_is_null(spark):
    df = spark.createDataFrame([(True, 5.0), (False, 1.0), (False, 2.0)], "g boolean, x double")
    r = stats.two_sample_ttest(df, "g", ["x"]).first()
    assert r["t"] is None and r["p_value"] is None


def test_vif_of_two_correlated_features(spark):
    rows = [(float(i), float(i) + (1.0 if i % 2 else -1.0), 3.0) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = df.agg(F.corr("a", "b")).first()[0]
    out = {x["feature"]: x["vif"] for x in stats.variance_inflation(df, {"s": ["a", "b", "c"]}).collect()}
    assert out["a"] == pytest.approx(1 / (1 - r * r), rel=1e-9)
    assert out["b"] == pytest.approx(1 / (1 - r * r), rel=1e-9)
    assert out["c"] is None


def test_auc_ties_count_half(spark):
    s = scored(spark, [(0, 0.5, 0), (1, 0.5, 1)])
    assert metrics.roc_auc(s).first()["auc"] == pytest.approx(0.5)


def test_roc_and_pr_points(spark):
    s = scored(spark, [(0, 0.1, 0), (0, 0.4, 0), (1, 0.35, 0), (1, 0.8, 1)])
    roc = sorted((r["fpr"], r["tpr"]) for r in metrics.roc_curve(s).collect())
    assert roc == [(0.0, 0.0), (0.0, 0.5), (0.5, 0.5), (0.5, 1.0), (1.0, 1.0)]
    pr = {r["threshold"]: (r["precision"], r["recall"]) for r in metrics.pr_curve(s).collect()}
    assert pr[None] == (1.0, 0.0)
    assert pr[0.35] == pytest.approx((2 / 3, 1.0))


def test_confusion_and_report(spark):
    s = scored(spark, [(1, 0.9, 1), (1, 0.2, 0), (0, 0.7, 1), (0, 0.1, 0), (0, 0.3, 0)])
    cm = {(r["label"], r["prediction"]): r["count"] for r in metrics.confusion_matrix(s).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 1}
    rep = {r["row_label"]: r for r in metrics.classification_report(s).collect()}
    assert rep["1"]["precision"] == pytest.approx(0.5)
    assert rep["0"]["recall"] == pytest.approx(2 / 3)
    assert rep["accuracy"]["f1"] == pytest.approx(0.6) and rep["accuracy"]["precision"] is None
    assert rep["weighted avg"]["support"] == 5


def test_agreement_metrics(spark):
    s = scored(spark, [(1, 0.9, 1), (1, 0.2, 0), (0, 0.7, 1), (0, 0.1, 0), (0, 0.3, 0)])
    m = {r["metric"]: r["value"] for r in metrics.agreement_metrics(s).collect()}
    tp, tn, fp, fn = 1, 2, 1, 1
    mcc = (tp * tn - fp * fn) / math.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    po = 0.6
    pe = ((tp + fn) * (tp + fp) + (tn + fp) * (tn + fn)) / 25
    assert m["matthews"] == pytest.approx(mcc)
    assert m["kappa"] == pytest.approx((po - pe) / (1 - pe))


def test_probability_metrics(spark):
    s = scored(spark, [(1, 1.0, 1), (0, 0.25, 0)])
    m = {r["metric"]: r["value"] for r in metrics.probability_metrics(s).collect()}
    assert m["brier"] == pytest.approx((0 + 0.0625) / 2)
    assert m["log_loss"] == pytest.approx((-math.log(1 - 1e-15) - math.log(0.75)) / 2)


def test_stratified_split_shares(spark):
    rows = [(f"u{i}", 1 if i < 10 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "user_pseudo_id string, conversion int")
    out = sampling.stratified_split(df, "conversion", "user_pseudo_id", 0.2, 42)
    counts = {(r["conversion"], r["split"]): r["count"] for r in out.groupBy("conversion", "split").count().collect()}
    assert counts[(1, "test")] == 2 and counts[(0, "test")] == 18
    again = sampling.stratified_split(df.repartition(7), "conversion", "user_pseudo_id", 0.2, 42)
    a = {r[0]: r[1] for r in out.select("user_pseudo_id", "split").collect()}
    b = {r[0]: r[1] for r in again.select("user_pseudo_id", "split").collect()}
    assert a == b


def test_test_sizes_rounding():
    sizes = sampling.test_sizes({0: 7, 1: 3}, 0.25)
    assert sum(sizes.values()) == 3
    assert abs(sizes[0] - 1.75) < 1 and abs(sizes[1] - 0.75) < 1


def test_folds_balanced(spark):
    df = spark.createDataFrame([(f"u{i}", i % 3 == 0) for i in range(53)], "user_pseudo_id string, c boolean")
    df = df.withColumn("c", F.col("c").cast("int"))
    folds = sampling.stratified_folds(df, "c", "user_pseudo_id", 5, 42)
    per = folds.groupBy("c", "fold").count().collect()
    for c in (0, 1):
        sizes = [r["count"] for r in per if r["c"] == c]
        assert max(sizes) - min(sizes) <= 1


def test_class_weights_balanced(spark):
    df = spark.createDataFrame([(1,)] * 10 + [(0,)] * 90, "conversion int")
    w = {r["conversion"]: r["weight"] for r in sampling.class_weights(df, "conversion").collect()}
    assert w[1] == pytest.approx(100 / 20) and w[0] == pytest.approx(100 / 180)
    w = {r["conversion"]: r["weight"] for r in sampling.class_weights(df, "conversion", 20).collect()}
    assert w == {1: 20.0, 0: 1.0}


def test_smote_parity_and_interpolation(spark):
    import numpy as np

    rng = np.random.default_rng(0)
    rows = [(f"n{i}", 0, [float(x) for x in rng.normal(size=3)]) for i in range(90)]
    rows += [(f"p{i}", 1, [float(x) for x in rng.normal(size=3) + 5]) for i in range(10)]
    df = spark.createDataFrame(rows, "user_pseudo_id string, conversion int, features array<double>")
    out = sampling.smote(df, "conversion", "user_pseudo_id", "features", 5, 42)
    counts = {r[0]: r[1] for r in out.groupBy("conversion").count().collect()}
    assert counts == {0: 90, 1: 90}
    synth = [r["features"] for r in out.filter("synthetic").collect()]
    assert len(synth) == 80
    pos = np.array([r[2] for r in rows if r[1] == 1])
    lo, hi = pos.min(axis=0) - 1e-9, pos.max(axis=0) + 1e-9
    assert all(((np.array(s) >= lo) & (np.array(s) <= hi)).all() for s in synth)


def test_exact_neighbours_match_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    pts = rng.normal(size=(60, 4))
    df = spark.createDataFrame([(f"k{i}", [float(x) for x in p]) for i, p in enumerate(pts)],
                               "user_pseudo_id string, features array<double>")
    nb = sampling.nearest_minority_neighbours(df, "user_pseudo_id", "features", 5, 42, candidates=3)
    got = {}
    for r in nb.collect():
        got.setdefault(r["user_pseudo_id"], set()).add(r["neighbour"])
    for i, p in enumerate(pts):
        d = np.sqrt(((pts - p) ** 2).sum(axis=1))
        d[i] = np.inf
        want = {f"k{j}" for j in np.argsort(d)[:5]}
        assert got[f"k{i}"] == want


def test_global_rank_is_a_consecutive_ordering(spark):
    from staywise.operators.ordering import global_rank

    rows = [(i, float((i * 7919) % 1000)) for i in range(5000)]
    df = spark.createDataFrame(rows, "k long, s double").repartition(13)
    ranked = global_rank(df, [F.col("s").desc(), F.col("k")], "rank").collect()
    got = {r["k"]: r["rank"] for r in ranked}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda x: (-x[1], x[0])))}
    assert got == want


def test_cumulative_matches_running_sums(spark):
    from staywise.operators.ordering import cumulative

    rows = [(g, i, float(i % 5)) for g in ("a", "b") for i in range(700)]
    df = spark.createDataFrame(rows, "g string, t long, x double").repartition(9)
    out = {(r["g"], r["t"]): r["cum_x"] for r in cumulative(df, ["g"], [F.col("t")], ["x"]).collect()}
    for g in ("a", "b"):
        total = 0.0
        for i in range(700):
            total += i % 5
            assert out[(g, i)] == total


def test_exact_quantiles_linear_interpolation(spark):
    import numpy as np
    from staywise.operators.ordering import exact_quantiles

    vals = [float(v) for v in np.random.default_rng(5).integers(0, 50, size=301)]
    df = spark.createDataFrame([("g", v) for v in vals], "grp string, value double")
    r = exact_quantiles(df, ["grp"], "value", [0.25, 0.5, 0.75]).first()
    assert r["n"] == 301
    for i, p in enumerate((0.25, 0.5, 0.75)):
        assert r[f"q_{i}"] == pytest.approx(float(np.percentile(vals, p * 100)))
