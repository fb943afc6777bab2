"""Exact global ranking and quantiles without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one task. Here rows are
range-partitioned on the full ordering key (ties are broken by the remaining key columns, so one hot
value cannot pile up), sorted and numbered inside each partition, and written once. Ranks are then the
written numbers, shifted by the sizes of all earlier partitions. As the numbers are read back and never
derived again, ranks do not depend on how Spark plans the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostwatch.sources.tables import new_run_dir

#: Bits of ``monotonically_increasing_id`` that number the rows of a partition.
ROW_BITS = 33


def _sort_col(c: str | Column) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def ordinal_rank(
    df: DataFrame,
    order: list[str | Column],
    group: list[str] | None = None,
    running: list[str] | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based ``rank_col`` in ``order`` within each ``group`` (few groups, e.g. features).

    ``running`` columns get a running sum ``<c>_cum`` over the same order (inclusive).
    ``order`` must be a total order within a group for ranks to be deterministic.
    """
    group = list(group or [])
    running = list(running or [])
    keys = [F.col(g).asc() for g in group] + [_sort_col(c) for c in order]
    # The id holds the partition above and the row's number within it below ROW_BITS.
    numbered = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id())
    path = f"{new_run_dir(df.sparkSession, 'ranking')}/numbered"
    numbered.write.parquet(path)
    parts = df.sparkSession.read.schema(numbered.schema).parquet(path).withColumns(
        {"_pid": F.shiftright("_id", ROW_BITS), "_row": F.col("_id").bitwiseAND((1 << ROW_BITS) - 1)})
    sizes = parts.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"), *[F.sum(c).alias(f"_s_{c}") for c in running]
    )
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid", *group, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in running],
    )
    for c in running:
        so_far = Window.partitionBy("_pid", *group).orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
        parts = parts.withColumn(f"{c}_cum", F.sum(c).over(so_far))
    # Offsets have a row per partition and group, however many rows there are. Groups may be NULL.
    same = F.col("a._pid") == F.col("b._pid")
    for g in group:
        same = same & F.col(f"a.{g}").eqNullSafe(F.col(f"b.{g}"))
    joined = parts.alias("a").join(F.broadcast(offsets.alias("b")), same)
    return joined.select(
        *[F.col(f"a.{c}") for c in df.columns], (F.col("_row") + F.col("_off")).cast("bigint").alias(rank_col),
        *[(F.col(f"a.{c}_cum") + F.col(f"_off_{c}")).alias(f"{c}_cum") for c in running])


def quantiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    group: list[str] | None = None,
) -> DataFrame:
    """Exact linear-interpolated quantiles (position q(n-1) in ascending order) per group.

    Returns one row per group and probability: ``*group, q, quantile``. Only the two order
    statistics around each position are kept, so the result is small however large the input.
    """
    group = list(group or [])
    vals = df.select(*group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # Each distinct value is one row with its count, so a value that most rows share weighs no more than others.
    distinct = vals.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_n"))
    reached = ordinal_rank(distinct, ["_v"], group=group, running=["_n"], rank_col="_r")
    position = F.col("q") * (F.col("_total") - 1)
    wanted = distinct.groupBy(*group).agg(F.sum("_n").alias("_total")).select(
        *group, "_total", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("q")
    ).select(*group, "q", (position - F.floor(position)).alias("_frac"), (F.floor(position) + 1).alias("_lo"),
             F.least(F.floor(position) + 2, F.col("_total")).alias("_hi"))
    same = F.lit(True)
    for g in group:
        same = same & F.col(f"a.{g}").eqNullSafe(F.col(f"b.{g}"))

    def holds(rank: str) -> Column:
        return (F.col(rank) <= F.col("_n_cum")) & (F.col(rank) > F.col("_n_cum") - F.col("_n"))

    found = reached.alias("a").join(F.broadcast(wanted.alias("b")), same & (holds("_lo") | holds("_hi")))
    low, high = F.max(F.when(holds("_lo"), F.col("_v"))), F.max(F.when(holds("_hi"), F.col("_v")))
    return found.groupBy(*[F.col(f"b.{g}") for g in group], "q").agg(
        (low + (high - low) * F.first("_frac")).alias("quantile"))
