"""Population stability index with quantile bins of the reference population."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostwatch.operators.ranking import quantiles

DIGITS = 9


def reference_edges(reference: DataFrame, value: str, bins: int, group: list[str]) -> DataFrame:
    """Per group the distinct quantiles of the reference at 0, 1/bins, ..., 1, as ``_edges``."""
    return quantiles(reference, value, [i / bins for i in range(bins + 1)], group=group).groupBy(*group).agg(
        F.array_sort(F.array_distinct(F.collect_list(F.round("quantile", DIGITS)))).alias("_edges"))


def psi_bins(reference: DataFrame, current: DataFrame, value: str = "value", bins: int = 10,
             group: list[str] | None = None) -> DataFrame:
    """Per group and bin: reference and current counts, and the group's PSI (repeated on each bin).

    Edges are the distinct reference quantiles at 0, 1/bins, ..., 1 (rounded like the values);
    fewer than 3 distinct edges give PSI 0; outer edges are open; bins are left-closed.
    """
    group = list(group or [])
    if not group:
        reference = reference.withColumn("_g", F.lit(0))
        current = current.withColumn("_g", F.lit(0))
        return psi_bins(reference, current, value, bins, ["_g"]).drop("_g")
    edges = reference_edges(reference, value, bins, group)
    edges = edges.select(*group, "_edges", (F.size("_edges") - 1).alias("_nbins"),
                         F.slice("_edges", 2, F.greatest(F.size("_edges") - 2, F.lit(0))).alias("_inner"))

    def bucketed(df: DataFrame, side: str) -> DataFrame:
        v = F.round(F.col(value).cast("double"), DIGITS)
        base = df.select(*group, v.alias("_v")).where(F.col("_v").isNotNull())
        joined = base.join(F.broadcast(edges), on=group, how="inner")
        b = F.size(F.filter("_inner", lambda e: e <= F.col("_v")))
        return joined.groupBy(*group, b.alias("bin")).agg(F.count(F.lit(1)).alias(side))

    ref_counts = bucketed(reference, "reference_count")
    cur_counts = bucketed(current, "current_count")
    skeleton = edges.select(*group, "_nbins", F.explode(F.sequence(F.lit(0), F.greatest(F.col("_nbins") - 1, F.lit(0)))).alias("bin"))
    table = skeleton.join(ref_counts, on=[*group, "bin"], how="left").join(cur_counts, on=[*group, "bin"], how="left")
    table = table.select(*group, "bin", "_nbins",
                         F.coalesce("reference_count", F.lit(0)).cast("bigint").alias("reference_count"),
                         F.coalesce("current_count", F.lit(0)).cast("bigint").alias("current_count"))
    gw = Window.partitionBy(*group)
    r_tot = F.sum("reference_count").over(gw)
    c_tot = F.sum("current_count").over(gw)
    r = (F.col("reference_count") + 0.5) / (r_tot + 0.5 * F.col("_nbins"))
    c = (F.col("current_count") + 0.5) / (c_tot + 0.5 * F.col("_nbins"))
    term = (c - r) * F.log(c / r)
    psi = F.when(F.col("_nbins") < 2, F.lit(0.0)).otherwise(F.sum(term).over(gw))
    return table.select(*group, F.col("bin").cast("int"), "reference_count", "current_count", psi.alias("psi"))


def psi_by_group(reference: DataFrame, current: DataFrame, value: str = "value", bins: int = 10,
                 group: list[str] | None = None) -> DataFrame:
    group = list(group or [])
    table = psi_bins(reference, current, value, bins, group)
    return table.groupBy(*group).agg(F.first("psi").alias("psi"))


def psi_by_period(values: DataFrame, period: str, first: Column, group: list[str], bins: int = 10) -> DataFrame:
    """The index of every later ``period`` against the ``first``, per ``group``; both sides are read together.

    ``values`` has ``value``, the period and the group. A group that the first period lacks gives no rows.
    """
    rounded = values.where("value is not null").withColumn("value", F.round(F.col("value").cast("double"), DIGITS))
    edges = reference_edges(values.where(F.col(period) == first), "value", bins, group)
    # One row of edges per group, however many values there are.
    placed = rounded.join(F.broadcast(edges), group)
    inner = F.filter("_edges", lambda e: (e > F.element_at("_edges", 1)) & (e < F.element_at("_edges", -1)))
    counts = placed.groupBy(*group, period, F.size(F.filter(inner, lambda e: e <= F.col("value"))).alias("bin")).agg(F.count("*").alias("n"))
    by_period = counts.groupBy(*group, period).agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"), F.sum("n").alias("total"))
    reference = by_period.where(F.col(period) == first).select(*group, F.col("counts").alias("_counts"), F.col("total").alias("_total"))
    pairs = by_period.where(F.col(period) > first).join(reference, group).join(F.broadcast(edges), group).withColumn("_bins", F.size("_edges") - 1)

    def share(found: str, total: str, k: Column) -> Column:
        return (F.coalesce(F.try_element_at(found, k), F.lit(0)) + 0.5) / (F.col(total) + 0.5 * F.col("_bins"))

    def term(k: Column) -> Column:
        now, before = share("counts", "total", k), share("_counts", "_total", k)
        return (now - before) * F.log(now / before)

    index = F.aggregate(F.transform(F.sequence(F.lit(0), F.col("_bins") - 1), term), F.lit(0.0), lambda a, b: a + b)
    return pairs.select(*group, period, F.when(F.col("_bins") < 2, 0.0).otherwise(index).alias("psi"))
