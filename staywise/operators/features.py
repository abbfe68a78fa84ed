"""Named numeric features for the conversion and cart-completion models.

``fit_encoding`` learns, from the rows it is given, the sorted levels of
each categorical column (one small aggregate per column) and the mean and
population standard deviation of each numeric column (one aggregate).  The
fitted encoding is then a plain projection:

* categorical ``c`` with value ``v`` gives feature ``c=v`` = 1.0 if equal
  else 0.0; nulls and unseen values give zeros; ``drop_first`` omits the
  first sorted level;
* numeric ``x`` gives ``(x - mean) / std`` (0 when std is 0) when scaling,
  else ``x``; booleans count as 0/1; missing values can be replaced by 0
  with an extra ``x_missing`` indicator.

As saved model stages the encoding is an ``SQLTransformer`` with the learned
constants, a vocabulary per categorical column and a ``VectorAssembler``, so a
reloaded pipeline encodes new rows exactly as at training time.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from typing import Optional, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import _partitions

CATEGORICAL = ("country", "device_category", "brand")
NUMERIC = (
    "no_availability", "refund", "num_views", "num_events", "num_engagement", "num_scrolls",
    "seconds_since_first_touch",
)


def text_array(values: Sequence[str]) -> Column:
    """A constant array of texts, as one literal however many there are."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


@dataclass(frozen=True)
class FeatureSpec:
    categorical: tuple = CATEGORICAL
    numeric: tuple = NUMERIC
    drop_first: bool = False
    scale: bool = True
    missing_indicators: bool = False


@dataclass
class Encoding:
    spec: FeatureSpec
    levels: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)
    missing: tuple = ()

    # ---------------------------------------------------------- names
    def kept_levels(self, column: str) -> list:
        lv = list(self.levels.get(column, []))
        return lv[1:] if self.spec.drop_first else lv

    def names(self) -> list:
        out = [f"{c}={v}" for c in self.spec.categorical for v in self.kept_levels(c)]
        out += list(self.spec.numeric)
        out += [f"{c}_missing" for c in self.missing]
        return out

    # ---------------------------------------------------------- expressions
    def numeric_sql(self) -> list:
        """One SQL expression per numeric feature and missing-value indicator."""
        out = []
        for c in self.spec.numeric:
            x = f"CAST(`{c}` AS DOUBLE)"
            if c in self.missing:
                x = f"coalesce({x}, 0.0D)"
            if self.spec.scale:
                std = self.stds.get(c) or 0.0
                x = "0.0D" if std == 0.0 else f"(({x} - {self.means[c]!r}D) / {std!r}D)"
            out.append(x)
        return out + [f"CASE WHEN `{c}` IS NULL THEN 1.0D ELSE 0.0D END" for c in self.missing]

    def values(self) -> Column:
        """All features of a row as an array, in ``names()`` order."""
        def one_hot(column: str) -> Column:
            return F.transform(text_array(self.kept_levels(column)),
                               lambda level: F.when(F.col(column) == level, 1.0).otherwise(0.0))

        return F.concat(*[one_hot(c) for c in self.spec.categorical if self.kept_levels(c)],
                        F.array(*[F.expr(e) for e in self.numeric_sql()]).cast("array<double>"))

    def transform_array(self, df: DataFrame, keep: Sequence[str], name: str = "values") -> DataFrame:
        """``keep`` columns plus an ``array<double>`` of the features."""
        return df.select(*keep, self.values().alias(name))

    def long_form(self, df: DataFrame, key: str) -> DataFrame:
        """One row per ``key`` and feature: (key, feature, value)."""
        arr = self.transform_array(df, [key], "_v")
        pairs = F.arrays_zip(text_array(self.names()).alias("feature"), F.col("_v").alias("value"))
        return arr.select(key, F.explode(pairs).alias("p")).select(key, "p.feature", "p.value")

    def stages(self, output: str = "features") -> list:
        """Saveable pipeline stages producing a ``features`` vector, sparse in the categories."""
        texts = [c for c in self.spec.categorical if self.kept_levels(c)]
        numbers = [f"_f{i}" for i in range(len(self.numeric_sql()))]
        select = [f"array_compact(array(`{c}`)) AS `_{c}_values`" for c in texts]
        select += [f"{e} AS {c}" for e, c in zip(self.numeric_sql(), numbers, strict=True)]
        one_hot = [CountVectorizerModel.from_vocabulary(self.kept_levels(c), f"_{c}_values", f"_{c}_vector") for c in texts]
        assembler = VectorAssembler(inputCols=[f"_{c}_vector" for c in texts] + numbers, outputCol=output,
                                    handleInvalid="keep")
        return [SQLTransformer(statement=f"SELECT *, {', '.join(select)} FROM __THIS__"), *one_hot, assembler]

    def to_json(self) -> str:
        d = asdict(self)
        return json.dumps(d, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Encoding":
        d = json.loads(text)
        spec = FeatureSpec(**{k: tuple(v) if isinstance(v, list) else v for k, v in d["spec"].items()})
        return Encoding(spec, d["levels"], d["means"], d["stds"], tuple(d["missing"]))


def fit_encoding(df: DataFrame, spec: FeatureSpec = FeatureSpec()) -> Encoding:
    """Learn levels, means and population standard deviations from ``df``."""
    levels = {}
    for c in spec.categorical:
        levels[c] = [r[0] for r in df.select(c).filter(F.col(c).isNotNull()).distinct().orderBy(c).collect()]
    aggs = []
    for c in spec.numeric:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}"), F.count_if(F.col(c).isNull()).alias(f"n_{c}")]
    row = df.agg(*aggs).collect()[0] if aggs else None
    means = {c: float(row[f"m_{c}"] or 0.0) for c in spec.numeric} if row else {}
    stds = {c: float(row[f"s_{c}"] or 0.0) for c in spec.numeric} if row else {}
    missing = tuple(c for c in spec.numeric if spec.missing_indicators and row and row[f"n_{c}"] > 0)
    return Encoding(spec, levels, means, stds, missing)


def polynomial_long_form(enc: Encoding, df: DataFrame, key: str) -> DataFrame:
    """Degree-two terms of the encoded features, one row per key and term.

    Terms are every feature ``a``, every square ``a^2`` and every product
    ``a*b`` with ``a`` before ``b`` in ascending name order; no constant.
    """
    names = enc.names()
    order = sorted(range(len(names)), key=names.__getitem__)
    one = len(names)
    terms = [(names[a], a, one) for a in order] + [(f"{names[a]}^2", a, a) for a in order]
    terms += [(f"{names[a]}*{names[b]}", a, b) for at, a in enumerate(order) for b in order[at + 1 :]]
    # One row per term, so it depends on the number of features only: a bounded broadcast.
    table = F.broadcast(df.sparkSession.createDataFrame(terms, "term string, _a int, _b int"))
    # Each row becomes thousands, so even a small table is spread over many tasks.  A feature alone is its product with one.
    values = df.repartition(_partitions(df)).select(key, F.concat(enc.values(), F.array(F.lit(1.0))).alias("_v"))
    return values.crossJoin(table).select(key, "term", (F.col("_v")[F.col("_a")] * F.col("_v")[F.col("_b")]).alias("value"))


def save_encoding(enc: Encoding, spark, path: str) -> None:
    spark.createDataFrame([(enc.to_json(),)], "encoding string").coalesce(1).write.mode("errorifexists").json(path)


def load_encoding(spark, path: str) -> Encoding:
    return Encoding.from_json(spark.read.json(path).collect()[0]["encoding"])
