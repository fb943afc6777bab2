"""Detector evaluation: confusion counts, average precision, threshold sweep, operating point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostwatch.operators.ranking import ordinal_rank, quantiles


def confusion_aggs(label: str = "label", alert: str = "alert") -> list[Column]:
    is_pos = F.col(label) == 1
    flag = F.coalesce(F.col(alert), F.lit(False))
    return [
        F.sum((is_pos & flag).cast("long")).alias("tp"),
        F.sum((~is_pos & flag).cast("long")).alias("fp"),
        F.sum((~is_pos & ~flag).cast("long")).alias("tn"),
        F.sum((is_pos & ~flag).cast("long")).alias("fn"),
    ]


def rates(tp: Column, fp: Column, tn: Column, fn: Column) -> dict[str, Column]:
    """Guarded precision, recall, F1, accuracy, alert rate and false-positive rate."""
    one = F.lit(1)
    precision = tp / F.greatest(tp + fp, one)
    recall = tp / F.greatest(tp + fn, one)
    n = tp + fp + tn + fn
    return {
        "precision": precision.cast("double"),
        "recall": recall.cast("double"),
        "f1": (F.lit(2.0) * precision * recall / F.greatest(precision + recall, F.lit(1e-12))).cast("double"),
        "accuracy": ((tp + tn) / F.greatest(n, one)).cast("double"),
        "alert_rate": ((tp + fp) / F.greatest(n, one)).cast("double"),
        "false_positive_rate": (fp / F.greatest(fp + tn, one)).cast("double"),
    }


def confusion_metrics(scored: DataFrame, group: list[str] | None = None,
                      label: str = "label", alert: str = "alert") -> DataFrame:
    """tp, fp, tn, fn, precision, recall, f1, accuracy (and alert_rate, false_positive_rate)."""
    group = list(group or [])
    counts = scored.groupBy(*group).agg(*confusion_aggs(label, alert))
    counts = counts.select(*group, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "tn", "fn")])
    r = rates(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    return counts.select(*group, "tp", "fp", "tn", "fn", *[v.alias(k) for k, v in r.items()])


def average_precision(scored: DataFrame, group: list[str] | None = None,
                      score: str = "score", label: str = "label", key: str = "session_id") -> DataFrame:
    """Mean precision at each positive, ranked by score desc then key asc; 0.0 with no positive.

    Ranking is exact and distributed (range partitioning plus offsets), so ties and hot score
    values never land in a single task.
    """
    group = list(group or [])
    base = scored.select(*group, F.col(score).alias("_score"), F.col(key).alias("_key"),
                         (F.col(label) == 1).cast("long").alias("_pos"))
    ranked = ordinal_rank(base, [F.col("_score").desc(), F.col("_key").asc()], group=group, running=["_pos"], rank_col="_rank")
    prec = F.when(F.col("_pos") == 1, F.col("_pos_cum") / F.col("_rank"))
    out = ranked.groupBy(*group).agg(
        F.coalesce(F.avg(prec), F.lit(0.0)).alias("average_precision"),
        F.sum("_pos").cast("bigint").alias("positives"),
        F.count(F.lit(1)).alias("sessions"),
    )
    return out


def _thresholds_passed(score: Column, points: int) -> Column:
    """Largest i in 0..points-1 with score >= i/(points-1), or -1; exact at the boundaries."""
    steps = points - 1
    guess = F.least(F.greatest(F.floor(score * F.lit(float(steps))), F.lit(-1)), F.lit(steps)).cast("int")
    up = guess + 1
    return (
        F.when((up <= steps) & (score >= up.cast("double") / F.lit(float(steps))), up)
        .when((guess >= 0) & (score < guess.cast("double") / F.lit(float(steps))), guess - 1)
        .otherwise(guess)
    )


def threshold_sweep(scored: DataFrame, points: int = 61, score: str = "score",
                    label: str = "label", key: str = "session_id") -> DataFrame:
    """Metrics at thresholds i/(points-1), i = 0..points-1 (alert when score >= threshold).

    Sessions are first reduced to counts per (last threshold passed, label) – at most 2 x
    (points+1) rows – so the sweep itself never touches per-session rows again.
    """
    steps = points - 1
    by_bucket = scored.groupBy(_thresholds_passed(F.col(score), points).alias("_k")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("_p"),
        F.sum((F.col(label) != 1).cast("long")).alias("_q"),
    )
    spark = scored.sparkSession
    passed = by_bucket.where(F.col("_k") >= 0).select(
        F.explode(F.sequence(F.lit(0), F.col("_k"))).alias("i"), "_p", "_q")
    grid = spark.range(points).select(F.col("id").cast("int").alias("i"), F.lit(0).cast("long").alias("_p"),
                                      F.lit(0).cast("long").alias("_q"))
    sweep = passed.unionByName(grid).groupBy("i").agg(F.sum("_p").alias("tp"), F.sum("_q").alias("fp"))
    total_p = by_bucket.select(F.sum("_p")).scalar()
    total_n = by_bucket.select(F.sum("_q")).scalar()
    ap = average_precision(scored, score=score, label=label, key=key).select("average_precision").scalar()
    sweep = sweep.select("*", total_p.alias("P"), total_n.alias("N"), ap.alias("average_precision"))
    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("P") - tp
    tn = F.col("N") - fp
    r = rates(tp, fp, tn, fn)
    return sweep.select(
        (F.col("i").cast("double") / F.lit(float(steps))).alias("threshold"),
        tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
        tn.cast("bigint").alias("tn"), fn.cast("bigint").alias("fn"),
        r["precision"].alias("precision"), r["recall"].alias("recall"), r["f1"].alias("f1"),
        r["accuracy"].alias("accuracy"), r["alert_rate"].alias("alert_rate"),
        F.col("average_precision"),
    )


def operating_point(sweep: DataFrame, capacity: float = 0.20) -> DataFrame:
    """Affordable threshold: alert_rate <= capacity, best recall, then precision, then lowest t."""
    return (
        sweep.where(F.col("alert_rate") <= F.lit(capacity))
        .orderBy(F.col("recall").desc(), F.col("precision").desc(), F.col("threshold").asc())
        .limit(1)
        .select("threshold", "precision", "recall", "f1", "alert_rate")
    )


def capacity_threshold(scored: DataFrame, q: float = 0.86, score: str = "score",
                       label: str = "label") -> DataFrame:
    """Threshold at the q-quantile of scores, with confusion metrics at score >= threshold."""
    cut = quantiles(scored, score, [q]).select("quantile").scalar()
    flagged = scored.select(score, label, cut.alias("threshold")).withColumn("alert", F.col(score) >= F.col("threshold"))
    m = confusion_metrics(flagged, group=["threshold"], label=label)
    return m.select("threshold", "tp", "fp", "tn", "fn", "precision", "recall", "alert_rate")
