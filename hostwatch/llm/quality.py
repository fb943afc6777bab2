"""Quality rules: text statistics, two fixed limits, and an isolation forest over the statistics.

The forest sets documents apart whose ratios are unlike those of most. Its trees are small, so that a kind of
junk with many documents still stands alone in them. Labelled rows set the threshold of its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch.llm import texts as X
from hostwatch.llm.isolation import Forest, grow
from hostwatch.operators.ranking import ordinal_rank
from hostwatch.sources import tables as T

SYMBOLS = b"#*$%&|<>"
_WHITE = X.WHITE_SPACE.encode()
_CONTINUED = bytes(range(0x80, 0xC0))

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
TREES = 200
TREE_ROWS = 64
#: Share of the documents labelled good that the threshold may reject.
GOOD_REJECTED = 0.005

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = ("word_length", "symbols", "variety")


def repeated_words(words: np.ndarray) -> int:
    """Words that stand in a three-word window found twice or more, its first occurrence included."""
    windows = X.window_hashes(words, (0, 1, 2))
    if not len(windows):
        return 0
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(words), bool)
    again[order] = np.r_[same, False] | np.r_[False, same]
    return int((again | np.r_[False, again[:-1]] | np.r_[False, False, again[:-2]]).sum())


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS`` and the ratios named in ``RATIOS`` of a whole text."""
    words = X.WORDS.hashes(text)
    lines = [line for line in text.split(b"\n") if line.strip(_WHITE)]
    chars = len(text.translate(None, _WHITE + _CONTINUED))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    counts = [len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)]
    # The variety of words falls with the length of any text; the logarithms take that out.
    variety = np.log(max(1, len(X.distinct(words)))) / np.log(max(2, len(words)))
    return counts, [min(chars / max(1, len(words)), 50.0), symbols / max(1, chars), variety]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts, and ``ratios`` of every row; NULL and empty texts have zeros."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in X.slices(batches):
            found = list(map(statistics, batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([counts[k] for counts, _ in found], pa.int64()) for k in range(len(COUNTS))),
                 pa.array([ratios for _, ratios in found], pa.list_(pa.float64()))], ["doc_id", *COUNTS, "ratios"])

    columns = ", ".join(f"{name} bigint" for name in COUNTS)
    return docs.select("doc_id", X.utf8()).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}, ratios array<double>")


def base_failed() -> F.Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def with_anomaly(rows: DataFrame, forest: Forest) -> DataFrame:
    """``anomaly`` of each row's ``ratios``."""
    shared = rows.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def anomaly(ratios):
        return ratios.__class__(shared.value.anomaly(np.stack(ratios.to_numpy())))

    return rows.withColumn("anomaly", anomaly("ratios"))


def threshold(scored: DataFrame) -> float:
    """The anomaly above which most bad rows lie, among those that at most ``GOOD_REJECTED`` of the good exceed.

    ``scored`` has the ``anomaly`` and ``quality`` of all labelled rows, at least one of them good.
    """
    counts = scored.groupBy("anomaly").agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    good, bad = counts.agg(F.sum("good"), F.sum("bad")).first()
    most = good - 1 - int(np.ceil((1 - GOOD_REJECTED) * (good - 1)))
    above = ordinal_rank(counts, [F.col("anomaly").desc()], running=["good", "bad"]).select(
        "anomaly", "good", (F.col("good_cum") - F.col("good")).alias("good_above"), (F.col("bad_cum") - F.col("bad")).alias("bad_above"))
    gain = F.col("bad_above") / bad - F.col("good_above") / good if bad else F.col("anomaly")
    return above.where((F.col("good") > 0) & (F.col("good_above") <= most)).orderBy(gain.desc(), "anomaly").first()["anomaly"]


def fit(table: DataFrame, labels: DataFrame, folder: str) -> tuple[Forest, float] | None:
    """The forest and its threshold, from all labelled rows of ``document_statistics`` that pass the limits.

    Each tree grows on a few random rows of its own, as isolation forests do; any labelled row may be among them. All
    labelled rows then set the threshold. None if no document is labelled good: then the limits alone decide.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = X.saved(table.where(~base_failed()).join(known, "doc_id").select("doc_id", "quality", "ratios"), folder, "labelled")
    if rows.where("quality = 1").isEmpty():
        return None
    drawn = rows.orderBy(F.xxhash64("doc_id", "ratios"), "doc_id", "ratios").limit(TREES * TREE_ROWS).orderBy(
        F.desc("quality"), "doc_id", "ratios").collect()
    forest = grow(np.array([row["ratios"] for row in drawn]), TREES, TREE_ROWS)
    return forest, threshold(with_anomaly(rows, forest))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of every row with ``base_failed``, the forest's ``anomaly`` and ``kept``.

    A document is kept if it passes the fixed limits and its anomaly does not exceed the threshold. NULL and
    empty texts fail the limits. Repeated rows are judged alike; of a document's labels the lower counts.
    """
    folder = T.new_run_dir(docs.sparkSession, "quality_rules")
    table = X.saved(document_statistics(docs), folder, "statistics")  # the texts are read once
    model = fit(table, labels, folder)
    table = table.withColumn("base_failed", base_failed())
    scored = with_anomaly(table, model[0]) if model else table.withColumn("anomaly", F.lit(0.0))
    limit = model[1] if model else 1.0
    return scored.drop("ratios").withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    return judge_documents(X.documents(spark, root), T.read_table(spark, root, "labels"))
