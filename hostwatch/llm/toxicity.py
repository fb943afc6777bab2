"""Toxicity scores from a sparse logistic model over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hostwatch.llm import ftrl
from hostwatch.llm import texts as X
from hostwatch.sources import tables as T

FEATURE_BITS = 20
#: Words of a feature, by their distance from its first: single words, pairs, and pairs around one word.
GRAMS = ((0,), (0, 1), (0, 2))
#: Labelled documents that the model is fitted on, about.
SAMPLE_ROWS = 20_000
PASSES = 3
PENALTIES = ftrl.Penalties(rate=1.0, l1=5.0, l2=0.3)
THRESHOLD = 0.3


def features(text: bytes) -> np.ndarray:
    """Numbers of the distinct features of a whole text; how often one occurs does not count."""
    words = X.TERMS.hashes(text)
    hashes = [X.window_hashes(words, gram) + np.uint64(k) for k, gram in enumerate(GRAMS)]
    return X.distinct(np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of the model's weights that aren't zero, the intercept's number being 2**FEATURE_BITS.

    Learns from labelled documents that aren't held out. Above ``sample_rows`` of them, a fixed sample of
    about that size is used. Without labels all scores are 0.5.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").where(~X.held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample_rows / max(1, known.count()))
    sample = known.where(X.in_sample(share)).select("doc_id", F.col("toxic").cast("bigint"))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in X.slices(batches):
            texts = batch.column(1).to_pylist()
            digests = pa.array([np.uint64(xxh3_64_intdigest(text)).view(np.int64) for text in texts], pa.int64())
            found = pa.array([features(text).astype(np.int32) for text in texts], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), digests, found], ["toxic", "digest", "features"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(digest.view(np.uint64), label, found.values.to_numpy()) for b in batches for digest, label, found in zip(
            b.column(1).to_numpy(), b.column(0).to_pylist(), b.column(2))]  # features stay in their batches' memory
        rows.sort(key=lambda row: row[:2])  # the order must not depend on the partitions
        weights = ftrl.train([(found, 1.0, label) for _, label, found in rows], 1 << FEATURE_BITS, 1, PASSES, PENALTIES)[:, 0]
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["feature", "weight"])

    # The sample has a stated size, so it is broadcast to the documents and learnt in one task, which gets no texts.
    texts = docs.select("doc_id", X.utf8().alias("text")).join(F.broadcast(sample), "doc_id").select("toxic", "text")
    prepared = texts.mapInArrow(prepare, "toxic bigint, digest bigint, features array<int>")
    found = prepared.repartition(1).mapInArrow(run, "feature bigint, weight double").toPandas()
    return found["feature"].to_numpy(np.int64), found["weight"].to_numpy(np.float64)


def score_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id`` and ``score`` of every row: how likely label 1 is for the whole text, from 0 to 1.

    Only the text is scored. NULL and empty texts get the score of a text without features. Repeated rows
    are scored alike; ``labels`` may be empty, hold NULLs, or name a document twice (the higher label counts).
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((1 << FEATURE_BITS) + 1)
        weights[model.value[0]] = model.value[1]
        for batch in X.slices(batches):
            sums = np.array([weights[features(text)].sum() for text in batch.column(1).to_pylist()]) + weights[-1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums, -50, 50))))], ["doc_id", "score"])

    return docs.select("doc_id", X.utf8()).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    scores = score_documents(X.documents(spark, root), T.read_table(spark, root, "labels"))
    return scores.select("doc_id", X.held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
