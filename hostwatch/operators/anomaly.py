"""Robust (median/MAD) anomaly score and a 2-D principal-component projection of sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostwatch.operators.ranking import quantiles
from hostwatch.operators.reports import unpivot_features

MAD_FLOOR = 1e-6
Z_CAP = 12.0


def robust_stats(fit: DataFrame, features: list[str]) -> list[tuple[str, float, float]]:
    """(feature, median, mad) with mad < 1e-6 replaced by population std + 0.001.

    Two exact distributed median passes over the unpivoted features; the result has one row per
    feature (bounded by the feature list), which is what the scoring expression needs.
    """
    long = unpivot_features(fit, features)
    med = quantiles(long, "value", [0.5], group=["feature"]).select("feature", F.col("quantile").alias("m"))
    std = long.groupBy("feature").agg(F.stddev_pop("value").alias("sd"))
    dev = long.join(F.broadcast(med), on="feature").select("feature", F.abs(F.col("value") - F.col("m")).alias("d"))
    mad = quantiles(dev, "d", [0.5], group=["feature"]).select("feature", F.col("quantile").alias("mad"))
    rows = med.join(mad, on="feature").join(std, on="feature").collect()
    out = {}
    for r in rows:
        mad_v = float(r["mad"])
        if mad_v < MAD_FLOOR:
            mad_v = float(r["sd"] or 0.0) + 1e-3
        out[r["feature"]] = (float(r["m"]), mad_v)
    return [(f, *out[f]) for f in features]


def robust_anomaly(sessions: DataFrame, features: list[str], fit: DataFrame | None = None) -> DataFrame:
    """1 - exp(-d/3), d = RMS over features of min(|x - median| / (1.4826 mad + 1e-6), 12).

    ``fit`` is the baseline population (default: the scored sessions themselves).
    """
    stats = robust_stats(fit if fit is not None else sessions, features)
    sq = None
    for f, m, mad in stats:
        z = F.least(F.abs(F.col(f).cast("double") - F.lit(m)) / F.lit(1.4826 * mad + 1e-6), F.lit(Z_CAP))
        sq = z * z if sq is None else sq + z * z
    d = F.sqrt(sq / F.lit(float(len(stats))))
    return sessions.withColumn("anomaly_score", F.lit(1.0) - F.exp(-d / F.lit(3.0)))


def projection_2d(sessions: DataFrame, features: list[str], floor: float = 1e-6) -> DataFrame:
    """x, y on the first two principal axes of the standardised (centred) feature matrix.

    MLlib's PCA builds the covariance matrix with a distributed aggregation (11 x 11 here); each
    axis is flipped so that its largest-magnitude loading is positive.
    """
    from pyspark.ml.feature import PCA, VectorAssembler

    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = sessions.agg(*aggs).first()
    z_cols = []
    for i, f in enumerate(features):
        s = float(row[f"s_{f}"] or 0.0)
        s = 1.0 if s < floor else s
        z_cols.append(((F.col(f).cast("double") - F.lit(float(row[f"m_{f}"]))) / F.lit(s)).alias(f"_z{i}"))
    std = sessions.select("session_id", "label", *z_cols)
    vec = VectorAssembler(inputCols=[f"_z{i}" for i in range(len(features))], outputCol="_v").transform(std)
    pcs = PCA(k=2, inputCol="_v", outputCol="_p").fit(vec).pc.toArray()
    axes = []
    for j in range(2):
        load = pcs[:, j]
        sign = 1.0 if load[abs(load).argmax()] >= 0 else -1.0
        axes.append([sign * float(v) for v in load])
    proj = [sum((F.lit(a[i]) * F.col(f"_z{i}") for i in range(len(features))), F.lit(0.0)) for a in axes]
    return std.select("session_id", "label", proj[0].alias("x"), proj[1].alias("y"))
