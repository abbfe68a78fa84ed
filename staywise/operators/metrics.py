"""Evaluation of scored rows: confusion counts, reports, curves and scores.

Input is any table with ``label`` (0/1), ``probability`` (score of class 1)
and ``prediction`` (0/1).  Count-based metrics are one aggregate of four
``count_if``s.  Curves work from counts per distinct score and running
totals in descending score order (range-partitioned, see ``ordering``), so
neither the rows nor the distinct scores are gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import cumulative


def _counts(scored: DataFrame) -> DataFrame:
    y, p = F.col("label"), F.col("prediction")
    return scored.agg(
        F.count_if((y == 1) & (p == 1)).cast("double").alias("tp"),
        F.count_if((y == 0) & (p == 1)).cast("double").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("double").alias("fn"),
        F.count_if((y == 0) & (p == 0)).cast("double").alias("tn"),
    )


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    c = _counts(scored)
    cells = F.array(
        *[F.struct(F.lit(l).alias("label"), F.lit(p).alias("prediction"), F.col(n).alias("count"))
          for l, p, n in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))]
    )
    return c.select(F.explode(cells).alias("x")).select(
        F.col("x.label").cast("int").alias("label"), F.col("x.prediction").cast("int").alias("prediction"),
        F.col("x.count").cast("long").alias("count"),
    )


def classification_report(scored: DataFrame) -> DataFrame:
    c = _counts(scored)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def cls(pos_tp, pos_fp, pos_fn):
        prec = _safe_div(pos_tp, pos_tp + pos_fp)
        rec = _safe_div(pos_tp, pos_tp + pos_fn)
        return prec, rec, _safe_div(2 * prec * rec, prec + rec)

    p1, r1, f1 = cls(tp, fp, fn)
    p0, r0, f0 = cls(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    def row(label, prec, rec, f, support):
        return F.struct(F.lit(label).alias("row_label"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("double").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", none, none, _safe_div(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", _safe_div(p0 * s0 + p1 * s1, n), _safe_div(r0 * s0 + r1 * s1, n),
            _safe_div(f0 * s0 + f1 * s1, n), n),
    )
    return c.select(F.explode(rows).alias("x")).select(
        F.col("x.row_label").alias("row_label"), F.col("x.precision").alias("precision"),
        F.col("x.recall").alias("recall"), F.col("x.f1").alias("f1"), F.col("x.support").cast("long").alias("support"),
    )


def agreement_metrics(scored: DataFrame) -> DataFrame:
    c = _counts(scored)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    acc = _safe_div(tp + tn, n)
    root = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    mcc = _safe_div(tp * tn - fp * fn, root)
    pe = _safe_div((tp + fn) * (tp + fp) + (tn + fp) * (tn + fn), n * n)
    kappa = F.when(pe != 1, (acc - pe) / (1 - pe)).otherwise(F.lit(0.0))
    rows = F.array(*[F.struct(F.lit(k).alias("metric"), v.alias("value"))
                     for k, v in (("accuracy", acc), ("matthews", mcc), ("kappa", kappa))])
    return c.select(F.explode(rows).alias("x")).select("x.metric", "x.value")


def probability_metrics(scored: DataFrame) -> DataFrame:
    p = F.least(F.greatest(F.col("probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col("label").cast("double")
    c = scored.agg(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg((F.col("probability") - y) ** 2).alias("brier"),
    )
    rows = F.array(F.struct(F.lit("log_loss").alias("metric"), F.col("log_loss").alias("value")),
                   F.struct(F.lit("brier").alias("metric"), F.col("brier").alias("value")))
    return c.select(F.explode(rows).alias("x")).select("x.metric", "x.value")


def score_table(scored: DataFrame) -> DataFrame:
    """Per distinct score (descending): positives, negatives and running totals of both."""
    per_score = scored.groupBy(F.col("probability").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).cast("double").alias("pos"),
        F.count_if(F.col("label") == 0).cast("double").alias("neg"),
    )
    return cumulative(per_score, [], [F.col("threshold")], ["pos", "neg"], descending=True)


def _class_totals(scored: DataFrame) -> tuple:
    """Numbers of positive and negative rows (two numbers to the Spark driver)."""
    row = scored.agg(
        F.count_if(F.col("label") == 1).cast("double").alias("P"),
        F.count_if(F.col("label") == 0).cast("double").alias("N"),
    ).first()
    return row["P"], row["N"]


def _share(count: str, total: float) -> Column:
    return F.col(count) / F.lit(total) if total > 0 else F.lit(None).cast("double")


def roc_curve(scored: DataFrame) -> DataFrame:
    P, N = _class_totals(scored)
    curve = score_table(scored).select("threshold", _share("cum_neg", N).alias("fpr"), _share("cum_pos", P).alias("tpr"))
    origin = scored.sparkSession.createDataFrame(
        [(None, 0.0 if N > 0 else None, 0.0 if P > 0 else None)], "threshold double, fpr double, tpr double"
    )
    return origin.unionByName(curve)


def roc_auc(scored: DataFrame) -> DataFrame:
    """Trapezoid area under the ROC points; ties in score move together (count half)."""
    P, N = _class_totals(scored)
    area = score_table(scored).agg(F.sum(F.col("neg") * (2 * F.col("cum_pos") - F.col("pos"))).alias("_a"))
    auc = F.col("_a") / F.lit(2 * P * N) if P > 0 and N > 0 else F.lit(None).cast("double")
    return area.select(auc.alias("auc"), F.lit(int(P)).cast("long").alias("positives"),
                       F.lit(int(N)).cast("long").alias("negatives"))


def pr_curve(scored: DataFrame) -> DataFrame:
    P, _ = _class_totals(scored)
    curve = score_table(scored).select(
        "threshold",
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        _share("cum_pos", P).alias("recall"),
    )
    end = scored.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return curve.unionByName(end)


def average_precision(scored: DataFrame) -> DataFrame:
    """Step sum of (recall_k - recall_k-1) * precision_k in descending score order."""
    P, _ = _class_totals(scored)
    s = score_table(scored).agg(
        F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("_s")
    )
    ap = F.coalesce(F.col("_s"), F.lit(0.0)) / F.lit(P) if P > 0 else F.lit(None).cast("double")
    return s.select(ap.alias("average_precision"))


def quality_by(scored: DataFrame, group: str) -> DataFrame:
    """Size, mean probability, ROC area, average precision and Brier score of the scored rows of each ``group``.

    Both ranking measures are null for a group with one class only.  All come
    from counts per distinct score, so no group is held in one task.
    """
    per_score = scored.groupBy(group, "probability").agg(
        F.count_if(F.col("label") == 1).cast("double").alias("pos"), F.count_if(F.col("label") == 0).cast("double").alias("neg"))
    running = cumulative(per_score, [group], [F.col("probability")], ["pos", "neg"], descending=True)
    p, pos, neg, above = (F.col(c) for c in ("probability", "pos", "neg", "cum_pos"))
    sums = running.groupBy(group).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum(p * (pos + neg)).alias("expected"),
        F.sum(neg * (2 * above - pos)).alias("area"), F.sum(pos * above / (above + F.col("cum_neg"))).alias("precision"),
        F.sum(pos * (1 - p) ** 2 + neg * p ** 2).alias("squares"),
    )
    P, N = F.col("P"), F.col("N")
    both = (P > 0) & (N > 0)
    return sums.select(
        group, (P + N).cast("long").alias("rows"), P.cast("long").alias("positives"), (F.col("expected") / (P + N)).alias("mean_probability"),
        F.when(both, F.col("area") / (2 * P * N)).alias("roc_auc"), F.when(both, F.col("precision") / P).alias("average_precision"),
        (F.col("squares") / (P + N)).alias("brier"),
    )


def hold_out_metrics(scored: DataFrame) -> dict:
    """Accuracy, precision, recall, F1 (positive class), ROC AUC and average precision."""
    rep = {r["row_label"]: r for r in classification_report(scored).collect()}
    auc = roc_auc(scored).first()["auc"]
    ap = average_precision(scored).first()["average_precision"]
    return {
        "accuracy": rep["accuracy"]["f1"],
        "precision": rep["1"]["precision"],
        "recall": rep["1"]["recall"],
        "f1": rep["1"]["f1"],
        "roc_auc": auc,
        "average_precision": ap,
    }
