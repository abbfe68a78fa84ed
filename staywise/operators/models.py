"""Conversion, cart-completion and segmentation models with Spark MLlib.

A model is a ``PipelineModel`` of the fitted feature encoding (an
``SQLTransformer`` carrying the learned constants plus a
``VectorAssembler``) followed by the fitted learner, so it saves, reloads
and scores new rows with no Python in the scoring path.

Learner settings:

* logistic regression: L2 penalty with inverse strength C = 1, expressed as
  ``regParam = 1 / (C * sum of weights)`` on unstandardized features;
* random forest: 200 trees, depth up to Spark's maximum (30); rows keep their
  node, as deep trees would be walked again for every level;
* gradient boosting: 100 rounds, depth 6, step 0.3;
* multilayer perceptron: hidden layers 64 and 32 (Spark's hidden units are
  sigmoid), 300 iterations.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import features as FE
from . import metrics as M
from . import sampling as S
from .events import USER
from .ordering import global_rank

SEED = 42


def to_vector(df: DataFrame, column: str = "features") -> DataFrame:
    return df.withColumn(column, array_to_vector(F.col(column)))


def scored_rows(model_output: DataFrame, label: str, key: str = USER) -> DataFrame:
    """(key, label, probability of class 1, prediction) from a classifier's output."""
    return model_output.select(
        F.col(key).alias(USER),
        F.col(label).cast("int").alias("label"),
        vector_to_array(F.col("probability"))[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


@dataclass
class FittedModel:
    model: PipelineModel
    encoding: FE.Encoding
    learner: object

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)


def logistic(weight_total: float, weight_col: Optional[str] = "weight", features: str = "features",
             label: str = "conversion") -> LogisticRegression:
    lr = LogisticRegression(featuresCol=features, labelCol=label, maxIter=1000,
                            regParam=1.0 / max(weight_total, 1.0), elasticNetParam=0.0,
                            standardization=False, family="binomial")
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


# Split statistics memory per task for tree learners: deep forests grow many
# nodes per level, and a larger budget splits more of them per data pass.
TREE_MEMORY_MB = 1024


def forest(label: str = "conversion", weight_col: Optional[str] = None) -> RandomForestClassifier:
    rf = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=200, maxDepth=30,
                                seed=SEED, maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True)
    if weight_col:
        rf.setWeightCol(weight_col)
    return rf


def boosted(label: str = "conversion", weight_col: Optional[str] = None) -> GBTClassifier:
    gbt = GBTClassifier(labelCol=label, featuresCol="features", maxIter=100, maxDepth=6, stepSize=0.3,
                        seed=SEED)
    if weight_col:
        gbt.setWeightCol(weight_col)
    return gbt


def perceptron(n_features: int, label: str = "conversion") -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(labelCol=label, featuresCol="features",
                                          layers=[n_features, 64, 32, 2], maxIter=300, seed=SEED)


# Rows per partition of a training table: at most so many that a large table
# spreads over the cluster, and, while cores are idle, no fewer than amortise the
# per-iteration scheduling of iterative learners.
ROWS_PER_TRAINING_PARTITION = 250_000
LEAST_ROWS_PER_TRAINING_PARTITION = 10_000


def training_partitions(rows: int, cores: int) -> int:
    """Partitions for a training table: one per core, within the limits of rows per partition."""
    return max(1, -(-rows // ROWS_PER_TRAINING_PARTITION), min(cores, -(-rows // LEAST_ROWS_PER_TRAINING_PARTITION)))


def sized_for_training(df: DataFrame) -> DataFrame:
    """Repartition a (materialised) training table for the cores of the cluster."""
    return df.repartition(training_partitions(df.count(), df.sparkSession.sparkContext.defaultParallelism))


def fit_with_encoding(train: DataFrame, spec: FE.FeatureSpec, learner, label: str,
                      weights: Optional[DataFrame] = None, extra_stages: Sequence = ()) -> FittedModel:
    """Fit the encoding on ``train``, then the learner on the encoded rows."""
    enc = FE.fit_encoding(train, spec)
    stages = enc.stages()
    data = train
    if weights is not None:
        data = S.with_weights(train, label, weights)
    prepared = PipelineModel(stages + list(extra_stages)).transform(sized_for_training(data))
    fitted = learner.fit(prepared)
    return FittedModel(PipelineModel(stages + list(extra_stages) + [fitted]), enc, fitted)


def fit_on_vectors(train_vectors: DataFrame, enc: FE.Encoding, learner) -> FittedModel:
    """Fit a learner on precomputed feature vectors (e.g. oversampled rows) and
    package it behind the encoding stages for scoring raw rows."""
    fitted = learner.fit(sized_for_training(train_vectors))
    return FittedModel(PipelineModel(enc.stages() + [fitted]), enc, fitted)


def named_coefficients(fm: FittedModel, spark) -> DataFrame:
    coef = list(fm.learner.coefficients.toArray())
    return spark.createDataFrame(list(zip(fm.encoding.names(), [float(c) for c in coef], strict=True)),
                                 "feature string, coefficient double")


def named_importances(fm: FittedModel, spark) -> DataFrame:
    imp = list(fm.learner.featureImportances.toArray())
    return spark.createDataFrame(list(zip(fm.encoding.names(), [float(c) for c in imp], strict=True)),
                                 "feature string, importance double")


def top_by(table: DataFrame, value: Column, n: int, group: Optional[str] = None,
           name: str = "rank") -> DataFrame:
    """Rank rows by ``value`` descending (ties by feature) and keep the top ``n`` per group."""
    w = Window.partitionBy(group) if group else Window.partitionBy()
    ranked = table.withColumn(name, F.row_number().over(w.orderBy(value.desc(), F.col("feature"))).cast("int"))
    return ranked.filter(F.col(name) <= n)



def metrics_frame(spark, values: dict, extra: Optional[dict] = None) -> DataFrame:
    rows = [(k, None if v is None else float(v)) for k, v in values.items()]
    df = spark.createDataFrame(rows, "metric string, value double")
    for k, v in (extra or {}).items():
        df = df.withColumn(k, F.lit(v))
    return df


def conversion_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows plus ``conversion_probability`` and ``predicted_conversion`` (probability > 0.5)."""
    out = model.transform(rows)
    prob = vector_to_array(F.col("probability"))[1]
    return out.withColumn("conversion_probability", prob).withColumn(
        "predicted_conversion", (F.col("conversion_probability") > 0.5).cast("int")
    )


SCORE_COLUMNS = [USER, "country", "device_category", "brand", "purchase", "add_to_cart", "num_events",
                 "predicted_conversion", "conversion_probability"]
LEAD_COLUMNS = [USER, "country", "device_category", "brand", "num_events", "conversion_probability",
                "predicted_conversion", "rank"]


def score_users(model: PipelineModel, users: DataFrame) -> DataFrame:
    return conversion_probability(model, users).select(*SCORE_COLUMNS)


def rank_leads(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Visitors who neither bought nor carted, ranked by conversion probability (best first)."""
    cold = profiles.filter(~F.col("purchase") & ~F.col("add_to_cart"))
    scored = conversion_probability(model, cold)
    ranked = global_rank(scored, [F.col("conversion_probability").desc(), F.col(USER)], "rank")
    return ranked.select(*LEAD_COLUMNS)


# ------------------------------------------------------------------ segmentation

SEGMENT_NUMERIC = ("num_views", "num_events", "num_engagement", "num_scrolls", "seconds_since_first_touch")


def segment_features(profiles: DataFrame) -> tuple:
    """Top-10 country and brand buckets, drop-first one-hot, then every column standardized."""
    from .reports import bucket_top_n

    b = bucket_top_n(bucket_top_n(profiles, "country", 10), "brand", 10)
    spec = FE.FeatureSpec(categorical=("country", "device_category", "brand"), numeric=SEGMENT_NUMERIC,
                          drop_first=True, scale=False)
    enc = FE.fit_encoding(b, spec)
    arr = enc.transform_array(b, [USER, "country", "brand", "device_category"], "raw")
    d = len(enc.names())
    stats = arr.agg(*[F.avg(F.col("raw")[i]).alias(f"m{i}") for i in range(d)],
                    *[F.stddev_pop(F.col("raw")[i]).alias(f"s{i}") for i in range(d)]).first()
    means = [float(stats[f"m{i}"] or 0.0) for i in range(d)]
    stds = [float(stats[f"s{i}"] or 0.0) for i in range(d)]
    scaled = F.array(*[
        (F.col("raw")[i] - F.lit(means[i])) / F.lit(stds[i]) if stds[i] > 0 else F.lit(0.0) for i in range(d)
    ])
    return arr.withColumn("features", array_to_vector(scaled)), enc.names()


def kmeans(k: int, seed: int = SEED) -> KMeans:
    return KMeans(k=k, seed=seed, maxIter=300, featuresCol="features", predictionCol="_raw_cluster")


def number_by_size(assigned: DataFrame) -> DataFrame:
    """Renumber clusters 0..k-1 by size, 0 the largest (ties by the learner's index)."""
    sizes = assigned.groupBy("_raw_cluster").agg(F.count(F.lit(1)).alias("_n"))
    order = sizes.withColumn(
        "cluster", (F.row_number().over(Window.partitionBy().orderBy(F.col("_n").desc(), "_raw_cluster")) - 1).cast("int")
    )
    # One row per cluster: a bounded broadcast.
    return assigned.join(F.broadcast(order.select("_raw_cluster", "cluster")), "_raw_cluster")


def silhouette_and_cost(features: DataFrame, k: int) -> tuple:
    model = kmeans(k).fit(features)
    out = model.transform(features)
    sil = ClusteringEvaluator(featuresCol="features", predictionCol="_raw_cluster",
                              metricName="silhouette", distanceMeasure="squaredEuclidean").evaluate(out)
    return model.summary.trainingCost, sil


def polynomial_stage(features: str = "features", output: str = "poly") -> PolynomialExpansion:
    return PolynomialExpansion(degree=2, inputCol=features, outputCol=output)


def hold_out(scored: DataFrame) -> dict:
    return M.hold_out_metrics(scored)
