"""What-if event transforms: a benign software rollout (concept drift) and attacker mimicry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostwatch import schema
from hostwatch.functions import expressions as X

DRIFT_SHARE = 0.34
DRIFT_SEED = 2026
DRIFT_PROCESS = "new-ai-helper"


def concept_drift_events(events: DataFrame, share: float = DRIFT_SHARE, seed: int = DRIFT_SEED) -> DataFrame:
    """A seeded share of benign events becomes a signed helper with more risk and bytes.

    The draw is a hash of (seed, event_id), so it is independent of partitioning and re-runs.
    Adds ``drifted``; all other columns keep their names and types.
    """
    picked = (F.col("label") == 0) & (X.hash_unit(seed, "event_id") < F.lit(share))
    changes = {
        "process": F.lit(DRIFT_PROCESS),
        "signed": F.lit(1),
        "notarized": F.lit(1),
        "command_risk": X.clamp(F.col("command_risk") + F.lit(0.08), 0.0, 1.0),
        "bytes_out": (F.col("bytes_out") * F.lit(2.3)).cast("bigint"),
    }
    cols = [F.when(picked, changes[c]).otherwise(F.col(c)).cast(events.schema[c].dataType).alias(c)
            if c in changes else F.col(c) for c in events.columns]
    return events.select(*cols, F.coalesce(picked, F.lit(False)).alias("drifted"))


def mimicry_events(events: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Attack events look signed, flagless and quieter, under common process names by step."""
    names = list(names or schema.MIMICRY_PROCESS_NAMES)
    attack = F.col("label") == 1
    by_step = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("step") + 1)
    in_range = (F.col("step") >= 0) & (F.col("step") < len(names))
    changes = {
        "signed": F.lit(1),
        "notarized": F.lit(1),
        **{f: F.lit(0) for f in schema.BEHAVIOUR_FLAGS},
        "command_risk": F.col("command_risk") * F.lit(0.52),
        "file_write_count": F.least(F.col("file_write_count"), F.lit(28).cast("bigint")),
        "bytes_out": (F.col("bytes_out") * F.lit(0.35)).cast("bigint"),
        "process": F.when(in_range, by_step),
    }
    cols = [F.when(attack, changes[c]).otherwise(F.col(c)).cast(events.schema[c].dataType).alias(c)
            if c in changes else F.col(c) for c in events.columns]
    return events.select(*cols, F.coalesce(attack, F.lit(False)).alias("mimicked"))
