"""From raw documents to token ids: filter, de-duplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage before it kept and ``sf_dir`` the
folder of the tables it was made from. Stages hand on whole rows of ``documents``; the last returns ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch.llm import decontamination, pieces, quality, similarity, texts, toxicity, vocabularies
from hostwatch.sources import tables as T


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected; rows without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose toxicity score is below the threshold."""
    scores = toxicity.score_documents(docs, T.read_table(spark, sf_dir, "labels"))
    return _without(docs, scores.where(F.col("score") >= toxicity.THRESHOLD))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that pass the quality rules."""
    judged = quality.judge_documents(docs, T.read_table(spark, sf_dir, "labels"))
    return _without(docs, judged.where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar ones."""
    groups = similarity.similar_documents(docs)
    return _without(docs, groups.where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents without any window of a benchmark item."""
    found = decontamination.find_benchmark_windows(docs, T.read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where(F.size("item_ids") > 0))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document that is left."""
    return pieces.encode_documents(docs, vocabularies.tokenizer_path(pieces.MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder before the next stage."""
    folder = T.new_run_dir(spark, "corpus_pipeline")
    docs = texts.documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = texts.saved(stage(spark, docs, sf_dir), folder, f"stage_{number}")
    return docs
