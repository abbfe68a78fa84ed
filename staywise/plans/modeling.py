"""Export-folder jobs that train, evaluate, explain and apply models.

Each training job writes its artifacts (fitted model, scored hold-out rows,
named coefficients or importances) as a committed snapshot in a model
workspace under the shared checkpoint folder, and returns its hold-out
metrics.  Jobs that need a trained model (scoring, ranking, evaluation
reports, explanations) use the newest committed artifact of the job that
produces it, training it first when the workspace has none.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Sequence
from typing import Callable, Optional

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bookings, datasets, explain, metrics, models, profiles, reports, sampling
from ..operators import features as FE
from ..operators.events import USER
from ..operators.ordering import exact_quantiles
from ..sources.export import open_export
from ..sources.store import Snapshot, SnapshotStore, shared_root, written

LABEL = "conversion"
# Bumped whenever the layout of saved artifacts changes.
WORKSPACE_VERSION = 1


# ------------------------------------------------------------------ workspace

def workspace(spark: SparkSession, data_dir: str) -> SnapshotStore:
    """The model workspace of one export folder and application under the shared checkpoint folder.

    Artifacts are shared by the jobs of one application (a model trained
    once is scored, ranked and explained by the others); a new application
    starts a fresh workspace, so artifacts never outlive the code or data
    they were built from.  Production jobs pass saved models explicitly.
    """
    key = f"{os.path.abspath(data_dir)}|{spark.sparkContext.applicationId}"
    tag = hashlib.sha1(key.encode()).hexdigest()[:16]
    return SnapshotStore(spark, os.path.join(shared_root(spark), "staywise", f"models-v{WORKSPACE_VERSION}", tag), "models")


def artifact(spark: SparkSession, data_dir: str, job: str, train: Callable) -> Snapshot:
    """Newest committed artifact of ``job``; runs ``train(spark, data_dir)`` when there is none."""
    ws = workspace(spark, data_dir)
    snap = ws.latest(at_label=job)
    if snap is None:
        train(spark, data_dir)
        snap = ws.latest(at_label=job)
    return snap


def _conversion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.conversion_dataset(profiles.build_visitor_profiles(open_export(spark, data_dir).events))


def _split(spark: SparkSession, data_dir: str, share: float) -> DataFrame:
    """The conversion table with its seeded split, materialised once per share."""
    ws = workspace(spark, data_dir)
    label = f"split_{share}"
    snap = ws.latest(at_label=label)
    if snap is None:
        snap = ws.begin(label)
        # The exact per-class ranking makes several passes; rank a written table,
        # not the visitor aggregate.
        table = snap.write("conversion", _conversion_table(spark, data_dir))
        snap.write("rows", sampling.stratified_split(table, LABEL, USER, share, models.SEED))
        snap.commit()
    return snap.read("rows")


def _parts(split: DataFrame) -> tuple:
    return split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")


def _publish(spark, data_dir, job, fm: Optional[models.FittedModel], tables: dict) -> Snapshot:
    snap = workspace(spark, data_dir).begin(job)
    for name, df in tables.items():
        snap.write(name, df)
    if fm is not None:
        fm.model.save(snap.table_path("model"))
        FE.save_encoding(fm.encoding, spark, snap.table_path("encoding"))
        snap.tables = tuple(snap.tables) + ("model", "encoding")
    return snap.commit()


def _metrics(spark, scored: DataFrame, extra_cols: Optional[dict] = None, more: Optional[dict] = None) -> DataFrame:
    values = metrics.hold_out_metrics(scored)
    values.update(more or {})
    return models.metrics_frame(spark, values, extra_cols)


# ------------------------------------------------------------------ conversion models

REDUCED_NUMERIC = tuple(c for c in FE.NUMERIC if c != "num_views")


def _logistic_variant(spark, train: DataFrame, test: DataFrame, spec: FE.FeatureSpec, poly: bool = False):
    weights = sampling.class_weights(train, LABEL)
    total = train.count()
    extra = [models.polynomial_stage()] if poly else []
    lr = models.logistic(total, features="poly" if poly else "features")
    fm = models.fit_with_encoding(train, spec, lr, LABEL, weights, extra)
    return fm, models.scored_rows(fm.transform(test), LABEL)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced logistic regression, variants 'full' and 'reduced'; hold-out metrics per variant."""
    train, test = _parts(_split(spark, data_dir, 0.2))
    out = None
    for variant, spec in (("full", FE.FeatureSpec()),
                          ("reduced", FE.FeatureSpec(numeric=REDUCED_NUMERIC, drop_first=True))):
        fm, scored = _logistic_variant(spark, train, test, spec)
        coefs = models.named_coefficients(fm, spark).withColumn("variant", F.lit(variant))
        snap = _publish(spark, data_dir, f"fit_logistic_{variant}", fm, {"scored": scored, "coefficients": coefs})
        m = _metrics(spark, snap.read("scored")).withColumn("variant", F.lit(variant))
        out = m if out is None else out.unionByName(m)
    return out.select("variant", "metric", "value")


def fit_polynomial_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _parts(_split(spark, data_dir, 0.2))
    fm, scored = _logistic_variant(spark, train, test, FE.FeatureSpec(), poly=True)
    snap = _publish(spark, data_dir, "fit_polynomial_logistic", fm, {"scored": scored})
    return _metrics(spark, snap.read("scored"))


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _parts(_split(spark, data_dir, 0.2))
    enc = FE.fit_encoding(train, FE.FeatureSpec())
    fm = models.fit_with_encoding(train, FE.FeatureSpec(), models.perceptron(len(enc.names())), LABEL)
    snap = _publish(spark, data_dir, "fit_mlp", fm, {"scored": models.scored_rows(fm.transform(test), LABEL)})
    return _metrics(spark, snap.read("scored"))


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _parts(_split(spark, data_dir, 0.2))
    weights = sampling.class_weights(train, LABEL)
    fm = models.fit_with_encoding(train, FE.FeatureSpec(), models.forest(LABEL, "weight"), LABEL, weights)
    snap = _publish(spark, data_dir, "fit_forest", None, {
        "scored": models.scored_rows(fm.transform(test), LABEL),
        "importances": models.named_importances(fm, spark).withColumn("model", F.lit("fit_forest")),
    })
    return _metrics(spark, snap.read("scored"))


def _oversampled(train: DataFrame, enc: FE.Encoding) -> DataFrame:
    arr = enc.transform_array(train, [USER, LABEL], "features")
    return sampling.smote(arr, LABEL, USER, "features", 5, models.SEED)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the 0.3 split, drop-first unscaled encoding, grown to class parity."""
    train, _ = _parts(_split(spark, data_dir, 0.3))
    enc = FE.fit_encoding(train, FE.FeatureSpec(drop_first=True, scale=False))
    return _oversampled(train, enc)


def _materialised(spark, data_dir, purpose: str, df: DataFrame) -> DataFrame:
    """Write an intermediate table under the workspace and read it back (cuts the lineage)."""
    snap = workspace(spark, data_dir).begin(purpose)
    table = snap.write("rows", df)
    snap.commit()
    return table


def fit_forest_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _parts(_split(spark, data_dir, 0.25))
    enc = FE.fit_encoding(train, FE.FeatureSpec())
    grown = models.to_vector(_materialised(spark, data_dir, "oversampled_0.25", _oversampled(train, enc)))
    fm = models.fit_on_vectors(grown, enc, models.forest(LABEL))
    snap = _publish(spark, data_dir, "fit_forest_smote", None, {
        "scored": models.scored_rows(fm.transform(test), LABEL),
        "importances": models.named_importances(fm, spark).withColumn("model", F.lit("fit_forest_smote")),
    })
    return _metrics(spark, snap.read("scored"))


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _parts(_split(spark, data_dir, 0.3))
    weights = sampling.class_weights(train, LABEL, positive_weight=20)
    fm = models.fit_with_encoding(train, FE.FeatureSpec(scale=False), models.boosted(LABEL, "weight"), LABEL, weights)
    snap = _publish(spark, data_dir, "fit_boosted", None, {
        "scored": models.scored_rows(fm.transform(test), LABEL),
        "importances": models.named_importances(fm, spark).withColumn("model", F.lit("fit_boosted")),
    })
    return _metrics(spark, snap.read("scored"))


def fit_conversion(train: DataFrame) -> models.FittedModel:
    """Boosted trees on drop-first, unscaled features of ``train``, whose buyers are oversampled to parity."""
    enc = FE.fit_encoding(train, FE.FeatureSpec(drop_first=True, scale=False))
    grown = models.to_vector(written(_oversampled(train, enc), "oversampled"))
    return models.fit_on_vectors(grown, enc, models.boosted(LABEL))


def train_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed model: drop-first encoding, unscaled numbers, oversampled rows, boosted trees."""
    train, test = _parts(_split(spark, data_dir, 0.3))
    fm = fit_conversion(train)
    test_rows = test.select(USER, *[c for c in test.columns if c != USER])
    snap = _publish(spark, data_dir, "train_conversion_model", fm, {
        "scored": models.scored_rows(fm.transform(test), LABEL),
        "test_rows": test_rows,
    })
    return _metrics(spark, snap.read("scored"))


CART_TEXT = ("hotel_name", "room_code", "occupancy", "country", "brand")
CART_NUMERIC = ("total_nights", "days_to_check_in", "num_views", "num_events", "num_engagement", "num_scrolls",
                "seconds_since_first_touch")


def _cart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = open_export(spark, data_dir)
    purchases = bookings.build_purchases(ex.events, ex.hotel_hosts)
    carts = bookings.build_cart_adds(ex.events, ex.hotel_hosts)
    users = profiles.build_users(ex.events)
    return datasets.cart_completion_dataset(purchases, carts, users, ex.hotel_aliases)


def fit_cart_completion(train: DataFrame) -> models.FittedModel:
    """Boosted trees for the chance that a cart is bought, with weight 10 for bought ones."""
    spec = FE.FeatureSpec(categorical=CART_TEXT, numeric=CART_NUMERIC, drop_first=True, scale=False,
                          missing_indicators=True)
    weights = sampling.class_weights(train, "purchase", positive_weight=10)
    return models.fit_with_encoding(train, spec, models.boosted("purchase", "weight"), "purchase", weights)


def train_cart_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    snap = ws.latest(at_label="cart_split")
    if snap is None:
        snap = ws.begin("cart_split")
        table = snap.write("cart_completion", _cart_table(spark, data_dir))
        snap.write("rows", sampling.stratified_split(table, "purchase", USER, 0.3, models.SEED))
        snap.commit()
    train, test = _parts(snap.read("rows"))
    fm = fit_cart_completion(train)
    scored = models.scored_rows(fm.transform(test), "purchase")
    out = _publish(spark, data_dir, "train_cart_completion_model", fm, {"scored": scored})
    s = out.read("scored")
    extra = {r["metric"]: r["value"] for r in metrics.agreement_metrics(s).collect() if r["metric"] != "accuracy"}
    extra.update({r["metric"]: r["value"] for r in metrics.probability_metrics(s).collect()})
    return _metrics(spark, s, more=extra)


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five stratified folds of the full balanced logistic model; mean and population std of four metrics."""
    ws = workspace(spark, data_dir)
    snap = ws.begin("cross_validate")
    table = snap.write("conversion", _conversion_table(spark, data_dir))
    folds = snap.write("folds", sampling.stratified_folds(table, LABEL, USER, k, models.SEED))
    rows = []
    for f in range(k):
        train, test = folds.filter(F.col("fold") != f), folds.filter(F.col("fold") == f)
        _, scored = _logistic_variant(spark, train, test, FE.FeatureSpec())
        rep = {r["row_label"]: r for r in metrics.classification_report(scored).collect()}
        rows.append({"accuracy": rep["accuracy"]["f1"], "precision": rep["1"]["precision"],
                     "recall": rep["1"]["recall"], "f1": rep["1"]["f1"]})
    snap.commit()
    import statistics

    out = [(m, float(statistics.fmean(r[m] for r in rows)), float(statistics.pstdev([r[m] for r in rows])))
           for m in ("accuracy", "precision", "recall", "f1")]
    return spark.createDataFrame(out, "metric string, mean double, std double")


# ------------------------------------------------------------------ artifacts in use

def save_model(spark: SparkSession, model_dir: str, name: str, model: PipelineModel) -> PipelineModel:
    """Publish ``model`` as the newest one called ``name`` under ``model_dir``."""
    snap = SnapshotStore(spark, model_dir, f"{name}_model").begin(name)
    model.save(snap.table_path("model"))
    snap.tables = ("model",)
    snap.commit()
    return model


def saved_model(spark: SparkSession, model_dir: str, name: str) -> Optional[PipelineModel]:
    """The newest model called ``name`` under ``model_dir``, or None if it holds none."""
    snap = SnapshotStore(spark, model_dir, f"{name}_model").latest(at_label=name)
    return snap and PipelineModel.load(snap.table_path("model"))


def conversion_model(spark: SparkSession, data_dir: str, model_dir: Optional[str] = None) -> PipelineModel:
    """The model saved under ``model_dir``, trained and saved there when it holds none.

    Without a location it is the model of this application.
    """
    if model_dir is not None:
        saved = saved_model(spark, model_dir, LABEL)
        return saved or save_model(spark, model_dir, LABEL, conversion_model(spark, data_dir))
    snap = artifact(spark, data_dir, "train_conversion_model", train_conversion_model)
    return PipelineModel.load(snap.table_path("model"))


def _scored_of(spark, data_dir, job: str, train: Callable) -> DataFrame:
    return artifact(spark, data_dir, job, train).read("scored")


def score_users(spark: SparkSession, data_dir: str, model_dir: Optional[str] = None) -> DataFrame:
    """Scores of the stored user table, written apart from it."""
    users = profiles.build_users(open_export(spark, data_dir).events)
    scores = models.score_users(conversion_model(spark, data_dir, model_dir), users)
    snap = workspace(spark, data_dir).begin("scores")
    table = snap.write("scores", scores)
    snap.commit()
    return table


def rank_leads(spark: SparkSession, data_dir: str, model_dir: Optional[str] = None) -> DataFrame:
    prof = profiles.build_visitor_profiles(open_export(spark, data_dir).events)
    leads = models.rank_leads(conversion_model(spark, data_dir, model_dir), prof)
    snap = workspace(spark, data_dir).begin("leads")
    table = snap.write("leads", leads)
    snap.commit()
    return table


def rank_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    coefs = None
    for variant in ("full", "reduced"):
        snap = artifact(spark, data_dir, f"fit_logistic_{variant}", fit_logistic)
        c = snap.read("coefficients")
        coefs = c if coefs is None else coefs.unionByName(c)
    ranked = models.top_by(coefs, F.abs(F.col("coefficient")), 50, group="variant")
    return ranked.select("variant", "feature", "coefficient", "rank")


def rank_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    imps = None
    for job, train in (("fit_forest", fit_forest), ("fit_forest_smote", fit_forest_smote), ("fit_boosted", fit_boosted)):
        i = artifact(spark, data_dir, job, train).read("importances")
        imps = i if imps is None else imps.unionByName(i)
    ranked = models.top_by(imps, F.col("importance"), 20, group="model")
    return ranked.select("model", "feature", "importance", "rank", (F.col("rank") <= 10).alias("in_top_10"))


def _conversion_scored(spark, data_dir):
    return _scored_of(spark, data_dir, "train_conversion_model", train_conversion_model)


def _cart_scored(spark, data_dir):
    return _scored_of(spark, data_dir, "train_cart_completion_model", train_cart_completion_model)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_conversion_scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_conversion_scored(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(_conversion_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_conversion_scored(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_curve(_conversion_scored(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(_conversion_scored(spark, data_dir))


def agreement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.agreement_metrics(_cart_scored(spark, data_dir))


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.probability_metrics(_cart_scored(spark, data_dir))


# ------------------------------------------------------------------ datasets and features

def conversion_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conversion_table(spark, data_dir)


def cart_completion_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cart_table(spark, data_dir)


def forecast_dataset(spark: SparkSession, data_dir: str,
                     snapshots: Sequence[dt.date] = tuple(dt.date(2025, month, 1) for month in range(2, 13))) -> DataFrame:
    """Visitors as known at each snapshot, labelled by whether they buy or cart in the 30 days after it."""
    return datasets.visitor_snapshots(open_export(spark, data_dir).events, snapshots)


def conversion_features(spark: SparkSession, data_dir: str, drop_first: bool = False, scale: bool = True) -> DataFrame:
    table = written(_conversion_table(spark, data_dir), "conversion")
    enc = FE.fit_encoding(table, FE.FeatureSpec(drop_first=drop_first, scale=scale))
    return enc.long_form(table, USER)


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    table = written(_conversion_table(spark, data_dir), "conversion")
    enc = FE.fit_encoding(table, FE.FeatureSpec())
    return FE.polynomial_long_form(enc, table, USER)


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2) -> DataFrame:
    return _split(spark, data_dir, test_share).select(USER, LABEL, "split")


def class_weights(spark: SparkSession, data_dir: str, positive_weight: Optional[float] = None) -> DataFrame:
    return sampling.class_weights(_conversion_table(spark, data_dir), LABEL, positive_weight)


def conversion_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import stats

    prof = profiles.build_visitor_profiles(open_export(spark, data_dir).events)
    converted = prof.withColumn("_converted", F.col("purchase") | F.col("add_to_cart"))
    return stats.two_sample_ttest(converted, "_converted")


def feature_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import stats

    prof = profiles.build_visitor_profiles(open_export(spark, data_dir).events)
    sets = {"full": list(stats.VIF_FULL), "without_views": [c for c in stats.VIF_FULL if c != "num_views"]}
    return stats.variance_inflation(prof, sets)


# ------------------------------------------------------------------ segments

def _segments(spark: SparkSession, data_dir: str) -> Snapshot:
    ws = workspace(spark, data_dir)
    snap = ws.latest(at_label="segment_users_2")
    if snap is None:
        segment_users(spark, data_dir)
        snap = ws.latest(at_label="segment_users_2")
    return snap


def segment_users(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    prof = written(profiles.build_visitor_profiles(open_export(spark, data_dir).events), "profiles")
    feats, names = models.segment_features(prof)
    snap = workspace(spark, data_dir).begin(f"segment_users_{k}")
    feats = snap.write("features", feats.select(USER, "country", "brand", "device_category", "features"))
    model = models.kmeans(k).fit(feats)
    assigned = models.number_by_size(model.transform(feats))
    clusters = snap.write("clusters", assigned.select(USER, "cluster", "country", "brand", "device_category"))
    mapping = {r["_raw_cluster"]: r["cluster"] for r in assigned.select("_raw_cluster", "cluster").distinct().collect()}
    centres = [(mapping.get(i, i), names[j], float(v)) for i, c in enumerate(model.clusterCenters())
               for j, v in enumerate(c)]
    snap.write("centres", spark.createDataFrame(centres, "cluster int, feature string, value double"))
    snap.commit()
    return clusters.select(USER, "cluster")


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = written(profiles.build_visitor_profiles(open_export(spark, data_dir).events), "profiles")
    feats, _ = models.segment_features(prof)
    snap = workspace(spark, data_dir).begin("choose_k")
    feats = snap.write("features", feats.select(USER, "features"))
    rows = []
    for k in range(2, 11):
        cost, sil = models.silhouette_and_cost(feats, k)
        rows.append((k, float(cost), float(sil), "squared_euclidean"))
    snap.commit()
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double, distance string")


PROFILE_COLUMNS = ("num_views", "num_events", "num_engagement", "num_scrolls", "seconds_since_first_touch",
                   "no_availability", "refund")


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    clusters = _segments(spark, data_dir).read("clusters").select(USER, "cluster")
    prof = profiles.build_visitor_profiles(open_export(spark, data_dir).events).join(clusters, USER)
    long = prof.select("cluster", *[F.col(c).cast("double").alias(c) for c in PROFILE_COLUMNS]).unpivot(
        ["cluster"], list(PROFILE_COLUMNS), "column_name", "value")
    basic = long.groupBy("cluster", "column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = exact_quantiles(long, ["cluster", "column_name"], "value", [0.25, 0.5, 0.75])
    return basic.join(q, ["cluster", "column_name"]).select(
        "cluster", "column_name", "count", "mean", "std", "min",
        F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75"), "max",
    )


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    clusters = _segments(spark, data_dir).read("clusters")
    long = clusters.select("cluster", "country", "brand", "device_category").unpivot(
        ["cluster"], ["country", "brand", "device_category"], "column_name", "value")
    counts = long.groupBy("cluster", "column_name", "value").agg(F.count(F.lit(1)).alias("visitors"))
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("_size"))
    return counts.join(F.broadcast(sizes), "cluster").select(
        "cluster", "column_name", "value", "visitors", (F.col("visitors") / F.col("_size")).alias("share"))


def segment_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    clusters = _segments(spark, data_dir).read("clusters").select(USER, "cluster")
    joined = _conversion_table(spark, data_dir).join(clusters, USER)
    return joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if(F.col(LABEL) == 1).alias("converted"),
    ).withColumn("conversion_rate", F.col("converted") / F.col("visitors"))


# ------------------------------------------------------------------ explanations

def explain_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = artifact(spark, data_dir, "train_conversion_model", train_conversion_model)
    enc = FE.load_encoding(spark, snap.table_path("encoding"))
    return explain.explain_rows(spark, snap.table_path("model"), enc, snap.read("test_rows"), USER)


def explain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.explain_summary(explain_rows(spark, data_dir))
