"""Token counts of documents through a stored cache of content digests.

A document is looked up by the digest of its normalised text and of the tokenizer file. Only distinct contents
that the cache lacks are encoded, once each, and their counts are appended to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch.llm import texts as X
from hostwatch.llm import vocabularies as V
from hostwatch.sources import tables as T

TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
CACHE_SCHEMA = "tokenizer string, content string, n_tokens bigint"


@lru_cache(maxsize=2)
def token_counter(data: bytes, kind: str) -> Callable[[str], int]:
    """Counts the tokens of a whole text, without begin, end or other added tokens."""
    if kind == "model":
        from hostwatch.llm.pieces import piece_encoder

        encode = piece_encoder(data)
        return lambda text: len(encode(text)) // 4
    tokenizer = V.loaded_tokenizer(data)

    def count(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False))

    rule = V.chunk_rule(data)
    if rule == "none":
        return count
    chunks = V.ChunkTable((lambda chunk: count(chunk.decode())) if rule == "white" else count)
    cut = (lambda text: text.encode().split()) if rule == "white" else V.spaced_chunks
    return lambda text: sum(map(chunks.__getitem__, cut(text)))


def content_digest(text: F.Column, white_space_counts: bool) -> F.Column:
    """Digest of the content; texts that differ only in white space are equal if the tokenizer drops it."""
    text = F.coalesce(text, F.lit(""))
    if not white_space_counts:
        text = F.trim(F.regexp_replace(text, r"[\t\n\x0B\f\r]+| {2,}", " "))
    return F.sha2(text, 256)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row, through the cache at ``cache_path``.

    The cache is a Parquet table of ``tokenizer``, ``content`` and ``n_tokens``; it is made if absent and
    only ever appended to. NULL counts as the empty text, which has no tokens. Repeated rows are encoded
    once and returned as often as they occur. A run that dies before its append leaves the cache as it was.
    """
    spark = docs.sparkSession
    data = V.shipped(spark, tokenizer_path)
    kind = "model" if tokenizer_path.endswith(".model") else "json"
    version = hashlib.sha256(data.value).hexdigest()
    drops_white = kind == "json" and V.chunk_rule(data.value) == "white"
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    def known() -> DataFrame:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        return cache.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))  # two runs may add the same row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(data.value, kind)
        for batch in X.slices(batches):
            counts = pa.array([count(text) for text in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], ["content", "n_tokens"])

    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        content_digest(F.col("text"), not drops_white).alias("content"))
    misses = (keyed.select("content", "text").join(known(), "content", "left_anti")
              .groupBy("content").agg(F.first("text").alias("text")))
    (misses.mapInArrow(run, "content string, n_tokens bigint")
     .select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache_path))
    return (keyed.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
            .join(known(), "content").select("doc_id", "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_path: str | None = None,
                          cache_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``TOKEN_LIMIT`` tokens.

    Without ``cache_path`` the run starts a new cache below the shared folder.
    """
    cache_path = cache_path or f"{T.new_run_dir(spark, 'token_counts')}/cache"
    counts = count_tokens(X.documents(spark, root), tokenizer_path or V.tokenizer_path(TOKENIZER), cache_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
