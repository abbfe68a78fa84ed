"""Two-sample t-tests and variance inflation factors.

Both reduce the table to a handful of moments in one distributed aggregate;
only those few numbers (per metric, or a d x d correlation matrix) are
finished on the Spark driver.
"""

from __future__ import annotations

import math
from typing import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TTEST_METRICS = ("num_events", "seconds_since_first_touch", "num_views", "num_engagement", "num_scrolls")
VIF_FULL = ("no_availability", "refund", "num_views", "num_events", "num_engagement", "num_scrolls",
            "seconds_since_first_touch")


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom.

    With T = sqrt(df) * tan(angle) the density is proportional to
    cos(angle) ** (df - 1).  The share beyond the angle of ``t`` is a ratio of
    two integrals; each stops where the density has fallen by exp(-45).
    """
    nodes, weights = np.polynomial.legendre.leggauss(200)

    def beyond(start: float) -> float:
        """Integral from ``start`` = log(1 + tan(angle) ** 2) on, relative to the density there."""
        end = start + 90.0 / max(df - 1.0, 0.2)
        low, high = (math.atan(math.sqrt(math.expm1(x))) for x in (start, end))
        angles = low + (high - low) * (nodes + 1) / 2
        fall = (np.log1p(np.tan(angles) ** 2) - start) * (df - 1) / 2
        return float(weights @ np.exp(-fall)) * (high - low) / 2

    start = math.log1p(t * t / df)
    return min(1.0, beyond(start) / beyond(0.0) * math.exp(-start * (df - 1) / 2))


def two_sample_ttest(df: DataFrame, group: str, metrics: Sequence[str] = TTEST_METRICS,
                     alpha: float = 0.01) -> DataFrame:
    """Pooled-variance two-sided t-test of each metric between ``group`` true (1) and false (0)."""
    g = F.col(group).cast("boolean")
    aggs = []
    for m in metrics:
        x = F.col(m).cast("double")
        for tag, cond in (("1", g), ("0", ~g)):
            v = F.when(cond, x)
            aggs += [F.count(v).alias(f"{m}__n{tag}"), F.avg(v).alias(f"{m}__m{tag}"),
                     F.var_samp(v).alias(f"{m}__v{tag}")]
    row = df.agg(*aggs).first()
    out = []
    for m in metrics:
        n1, m1, v1 = row[f"{m}__n1"], row[f"{m}__m1"], row[f"{m}__v1"]
        n0, m0, v0 = row[f"{m}__n0"], row[f"{m}__m0"], row[f"{m}__v0"]
        dof = n1 + n0 - 2
        t = p = None
        if n1 >= 2 and n0 >= 2:
            s2 = ((n1 - 1) * v1 + (n0 - 1) * v0) / dof
            if s2 > 0:
                t = (m1 - m0) / math.sqrt(s2 * (1.0 / n1 + 1.0 / n0))
                p = t_two_sided_p(t, dof)
        out.append((m, int(n1), m1, int(n0), m0, t, int(dof), p, None if p is None else bool(p < alpha)))
    return df.sparkSession.createDataFrame(
        out,
        "metric string, n1 long, mean1 double, n0 long, mean0 double, t double, df long, "
        "p_value double, significant boolean",
    )


def variance_inflation(df: DataFrame, feature_sets: dict) -> DataFrame:
    """VIF of each feature of each set, from its least-squares fit on the others.

    Correlations come from one aggregate of ``corr`` over all pairs;
    constant features get null and are left out of the others' fits; so does a
    feature that the others determine exactly.
    """
    columns = sorted({c for cols in feature_sets.values() for c in cols})
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    spread = cast.agg(*[F.stddev_pop(c).alias(f"s__{c}") for c in columns]).first()
    varying = [c for c in columns if (spread[f"s__{c}"] or 0.0) > 0.0]
    pairs = [(a, b) for i, a in enumerate(varying) for b in varying[i + 1:]]
    row = cast.agg(*[F.corr(a, b).alias(f"c__{a}__{b}") for a, b in pairs]).first() if pairs else {}
    out = []
    for name, cols in feature_sets.items():
        live = [c for c in cols if c in varying]
        vif = {c: None for c in cols}
        if live:
            R = np.eye(len(live))
            for i, a in enumerate(live):
                for j, b in enumerate(live):
                    if i < j:
                        x, y = sorted((a, b), key=varying.index)
                        R[i, j] = R[j, i] = row[f"c__{x}__{y}"]
            for i, c in enumerate(live):
                others = np.delete(np.arange(len(live)), i)
                shared = R[i, others]
                unexplained = 1.0 - shared @ np.linalg.pinv(R[np.ix_(others, others)], 1e-12, hermitian=True) @ shared
                vif[c] = float(1.0 / unexplained) if unexplained > 1e-10 else None
        out += [(name, c, vif[c]) for c in cols]
    return df.sparkSession.createDataFrame(out, "feature_set string, feature string, vif double")
