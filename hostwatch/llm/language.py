"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

The model is trained by follow-the-regularised-leader with an elastic-net penalty. A temperature, fitted on
rows that training left out, then makes its probabilities match how often it is right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hostwatch.llm import ftrl
from hostwatch.llm import texts as X

FEATURE_BITS = 14
NGRAMS = (1, 2, 3)
#: Documents of each language that the model is fitted on, about.
SAMPLE_ROWS = 2_000
PASSES = 2
PENALTIES = ftrl.Penalties(rate=1.0, l1=0.05, l2=0.01)
#: One row in so many of the sample serves the temperature instead of the weights.
CALIBRATION_EVERY = 5
TEMPERATURES = np.geomspace(0.05, 5, 60)
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of characters occurs in the lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint32)
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    rolling = np.zeros(len(codes), np.uint32)
    for n in range(1, max(NGRAMS) + 1):
        if len(codes) < n:
            break
        rolling = rolling[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
        if n in NGRAMS:
            counts += np.bincount((rolling * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS), minlength=1 << FEATURE_BITS)
    return counts


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of a text's features, damped by logarithms and scaled to length 1."""
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * idf[at]
    return at, values / max(np.sqrt(values @ values), 1e-12)


def inverse_frequencies(learnt: DataFrame) -> np.ndarray:
    """Log inverse document frequency of each n-gram, over all rows that may be learnt from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(1 << FEATURE_BITS, np.int64), 0
        for batch in X.slices(batches):
            for text in batch.column(0).to_pylist():
                seen += ngram_counts(text) > 0
                rows += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(len(seen)), -1)), pa.array(np.append(seen, rows))], ["feature", "docs"])

    rows = learnt.select("text").mapInArrow(run, "feature bigint, docs bigint").groupBy("feature").agg(F.sum("docs").alias("docs")).toPandas()
    docs = np.zeros((1 << FEATURE_BITS) + 1)
    docs[rows["feature"].to_numpy(np.int64)] = rows["docs"]
    return np.log((1 + docs[-1]) / (1 + docs[:-1])) + 1


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the right languages are likeliest."""
    def loss(temperature: float) -> float:
        return -np.log(np.maximum(ftrl.softmax(scores / temperature)[np.arange(len(labels)), labels], 1e-12)).mean()

    return min(TEMPERATURES.tolist(), key=loss) if len(labels) else 1.0


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, inverse frequencies and calibrated weights (features and an intercept, by languages).

    Learns from documents with a text and a language that aren't held out. Frequencies cover all of them;
    the weights are fitted on a fixed sample of about ``sample_rows`` per language.
    """
    learnt = docs.select("doc_id", "text", "lang").where("doc_id is not null and text is not null and lang is not null").where(~X.held_out())
    sizes = learnt.groupBy("lang").agg(F.count("*").alias("docs"))
    idf = inverse_frequencies(learnt)
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(xxh3_64_intdigest(text), lang, text) for b in batches for lang, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist())]
        rows.sort()  # by digest, so that the order does not depend on the partitions
        langs = sorted({lang for _, lang, _ in rows})
        known = [(*tf_idf(ngram_counts(text), shared.value), langs.index(lang)) for _, lang, text in rows]
        own, rest = [r for k, r in enumerate(known) if k % CALIBRATION_EVERY], known[::CALIBRATION_EVERY]
        if len(langs) > 1:
            weights = ftrl.train(own, 1 << FEATURE_BITS, len(langs), PASSES, PENALTIES)
            scores = np.array([x @ weights[at] + weights[-1] for at, x, _ in rest])
            weights /= best_temperature(scores, np.array([label for *_, label in rest]))
        else:
            weights = np.zeros(((1 << FEATURE_BITS) + 1, len(langs)))
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(weights.T.tolist(), pa.list_(pa.float64()))], ["lang", "weights"])

    chosen = learnt.join(F.broadcast(sizes), "lang").where(X.in_sample(F.lit(sample_rows) / F.col("docs")))
    found = chosen.select("lang", "text").repartition(1).mapInArrow(run, "lang string, weights array<double>").collect()
    weights = np.array([row["weights"] for row in found]).reshape(len(found), (1 << FEATURE_BITS) + 1).T
    return [row["lang"] for row in found], idf, weights


def predict_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, its probability, of every row, from the whole text alone.

    NULL texts and texts without a letter are ``und`` with score 0, as is every text if there is nothing to
    learn from. Between equal probabilities the language first in the alphabet wins.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, idf, weights = model.value

        def predicted(text: str | None) -> tuple[str, float]:
            if not langs or not text or not has_letter(text):
                return UNKNOWN, 0.0
            at, values = tf_idf(ngram_counts(text), idf)
            chances = ftrl.softmax(values @ weights[at] + weights[-1])
            return langs[best := int(chances.argmax())], float(chances[best])

        for batch in X.slices(batches):
            found = [predicted(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    found = predict_languages(X.documents(spark, root))
    return found.select("doc_id", X.held_out().alias("held_out"), "lang_pred", "score")
