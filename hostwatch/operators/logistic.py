"""Balanced, L2-regularised logistic detector: fit with MLlib, score as a Catalyst expression."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostwatch.functions import expressions as X

L2 = 0.02
MODEL_ROW_SCHEMA = T.StructType([
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("mean", T.ArrayType(T.DoubleType())),
    T.StructField("scale", T.ArrayType(T.DoubleType())),
])


@dataclass(frozen=True)
class LogisticModel:
    """Weights (intercept first) over standardised features ``(x - mean) / scale``."""

    feature_names: list[str]
    weights: list[float]
    mean: list[float]
    scale: list[float]
    threshold: float = 0.5

    def linear(self) -> Column:
        z = F.lit(float(self.weights[0]))
        for name, w, m, s in zip(self.feature_names, self.weights[1:], self.mean, self.scale):
            z = z + F.lit(float(w)) * ((F.col(name).cast("double") - F.lit(float(m))) / F.lit(float(s)))
        return z

    def score(self) -> Column:
        """sigmoid of the linear form clipped to [-30, 30]; a pure projection inside codegen."""
        return X.sigmoid_clipped(self.linear())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        row = (list(self.feature_names), [float(w) for w in self.weights],
               [float(m) for m in self.mean], [float(s) for s in self.scale])
        return spark.createDataFrame([row], MODEL_ROW_SCHEMA)

    @staticmethod
    def from_row(row, threshold: float | None = None) -> "LogisticModel":
        thr = threshold if threshold is not None else (row["threshold"] if "threshold" in row.asDict() else 0.5)
        return LogisticModel(list(row["feature_names"]), list(row["weights"]), list(row["mean"]),
                             list(row["scale"]), float(thr))


def score_with_models(sessions: DataFrame, models: DataFrame) -> DataFrame:
    """``session_id, label, model_id, z, score, threshold`` of each session under each model row; ``z`` is the linear form.

    The models stay a table: each session is an array of values, and each model knows the places of its own features
    in it. Every session meets every model, as many rows as the comparison has.
    """
    names = [c for c, kind in sessions.dtypes if kind in ("int", "bigint", "double", "float")]
    values = F.array(*[F.col(c).cast("double") for c in names])
    # A feature that the sessions don't have is at no place, and its model has no score.
    known = F.array(*map(F.lit, names))
    places = F.transform("feature_names", lambda name: F.nullif(F.array_position(known, name), F.lit(0)).cast("int"))
    terms = F.transform("_places", lambda place, i: F.element_at("weights", i + 2) * (
        (F.element_at("_x", place) - F.element_at("mean", i + 1)) / F.element_at("scale", i + 1)))
    linear = F.aggregate(terms, F.element_at("weights", 1), lambda total, term: total + term)
    return sessions.select("session_id", "label", values.alias("_x")).crossJoin(
        models.select("model_id", places.alias("_places"), "weights", "mean", "scale", "threshold")).select(
        "session_id", "label", "model_id", linear.alias("z"), "threshold").withColumn("score", X.sigmoid_clipped(F.col("z")))


def standardisation(train: DataFrame, features: list[str], floor: float = 1e-9) -> tuple[list[float], list[float]]:
    """Training means and population standard deviations (below ``floor`` replaced by 1); one pass."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    mean = [float(row[f"m_{f}"]) for f in features]
    scale = []
    for f in features:
        s = row[f"s_{f}"]
        s = 0.0 if s is None else float(s)
        scale.append(1.0 if s < floor else s)
    return mean, scale


def fit_logistic(train: DataFrame, features: list[str], label: str = "label", l2: float = L2,
                 max_iter: int = 400) -> LogisticModel:
    """Minimise weighted mean log loss + l2/2 * |w|^2 (intercept free) with balanced class weights.

    Class weight n / (2 x class count) makes the weights sum to n, so MLlib's weighted mean loss
    with ``regParam = l2`` and ``standardization=False`` on pre-standardised columns is exactly
    this objective. The solver (L-BFGS) aggregates gradients across executors.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    n_total, n_pos = train.agg(F.count(F.lit(1)), F.sum((F.col(label) == 1).cast("long"))).first()
    n_pos = int(n_pos or 0)
    n_neg = int(n_total) - n_pos
    if n_pos == 0 or n_neg == 0:
        raise ValueError("training needs both labels")
    mean, scale = standardisation(train, features)
    w_pos = n_total / (2.0 * max(n_pos, 1))
    w_neg = n_total / (2.0 * max(n_neg, 1))
    std_cols = [((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(f"_z{i}")
                for i, (f, m, s) in enumerate(zip(features, mean, scale))]
    prepared = train.select(
        *std_cols,
        (F.col(label) == 1).cast("double").alias("_y"),
        F.when(F.col(label) == 1, F.lit(w_pos)).otherwise(F.lit(w_neg)).alias("_w"),
    )
    assembled = VectorAssembler(inputCols=[f"_z{i}" for i in range(len(features))], outputCol="_x").transform(prepared)
    lr = LogisticRegression(featuresCol="_x", labelCol="_y", weightCol="_w", regParam=l2, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-12)
    fitted = lr.fit(assembled)
    weights = [float(fitted.intercept), *[float(w) for w in fitted.coefficients]]
    return LogisticModel(list(features), weights, mean, scale, 0.5)


def objective(data: DataFrame, model: LogisticModel, label: str = "label", l2: float = L2) -> float:
    """Balanced weighted mean log loss plus l2/2 |w|^2 of a model on a data set (for checks)."""
    n_total, n_pos = data.agg(F.count(F.lit(1)), F.sum((F.col(label) == 1).cast("long"))).first()
    n_neg = n_total - n_pos
    w = F.when(F.col(label) == 1, F.lit(n_total / (2.0 * max(n_pos, 1)))).otherwise(F.lit(n_total / (2.0 * max(n_neg, 1))))
    z = model.linear()
    y = (F.col(label) == 1).cast("double")
    loss = F.log1p(F.exp(-F.abs(z))) + F.greatest(z, F.lit(0.0)) - y * z
    mean_loss = data.agg(F.sum(w * loss) / F.sum(w)).first()[0]
    return float(mean_loss) + 0.5 * l2 * sum(x * x for x in model.weights[1:])
