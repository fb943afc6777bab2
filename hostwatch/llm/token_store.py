"""Token ids in directly addressable codes.

Each document's ids are split into chunks of eight bits. Level 0 holds the lowest chunk of every id, level 1
the next chunk of those ids that have one, and so on. A bitmap per level marks the ids that go on, and a
directory of counts before every 512th id tells where they go on. Any single token is thus read by one byte
per level, without decoding what stands before it.

The store is a Parquet table in ascending document order: a row per document, in shards that hold consecutive
ranges of ids. A document is found through the file statistics of ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostwatch.llm import texts as X
from hostwatch.llm import vocabularies as V
from hostwatch.sources import tables as T

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
RANK_EVERY = 512

Level = dict[str, bytes]
LEVEL = pa.struct([("chunks", pa.binary()), ("goes_on", pa.binary()), ("ranks", pa.binary())])
STORE = "shard int, doc_id {}, shard_start bigint, n_tokens bigint, levels array<struct<chunks binary, goes_on binary, ranks binary>>"


def to_levels(ids: np.ndarray) -> list[Level]:
    """Directly addressable codes of unsigned 32-bit ids; no ids have no levels."""
    levels: list[Level] = []
    while len(ids):
        more = ids > 255
        sums = np.add.reduceat(more, np.arange(0, len(ids), RANK_EVERY), dtype=np.uint32)
        levels.append({"chunks": ids.astype(np.uint8).tobytes(), "goes_on": np.packbits(more, bitorder="little").tobytes(),
                       "ranks": (np.cumsum(sums, dtype=np.uint32) - sums).astype("<u4").tobytes()})
        ids = ids[more] >> 8
    return levels


def from_levels(levels: list[Level]) -> np.ndarray:
    """All ids of a document, as little-endian unsigned 32-bit integers."""
    ids = np.zeros(0, "<u4")
    for level in reversed(levels):
        low = np.frombuffer(level["chunks"], np.uint8).astype("<u4")
        more = np.unpackbits(np.frombuffer(level["goes_on"], np.uint8), count=len(low), bitorder="little").view(bool)
        low[more] |= ids << 8
        ids = low
    return ids


def token_at(levels: list[Level], position: int) -> int | None:
    """The id at a position, read from one byte per level; None beyond the ends."""
    if not levels or not 0 <= position < len(levels[0]["chunks"]):
        return None
    token = 0
    for k, level in enumerate(levels):
        token |= level["chunks"][position] << 8 * k
        if not level["goes_on"][position >> 3] >> (position & 7) & 1:
            break
        block = position // RANK_EVERY
        bits = int.from_bytes(level["goes_on"][block * RANK_EVERY // 8:(position >> 3) + 1], "little")
        before = bits & ((1 << position % RANK_EVERY) - 1)
        position = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") + before.bit_count()
    return token


@lru_cache(maxsize=2)
def text_encoder(data: bytes) -> Callable[[str], bytes]:
    """One encoder per tokenizer and Python worker, so that its table lasts from task to task."""
    return V.byte_level_encoder(data)


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Encode every document, append ``end_id`` to each, and write the store at ``path``.

    NULL and empty texts have the end id alone. Rows without an id come first; rows that share an id follow
    each other in the order of their texts.
    """
    data = V.shipped(docs.sparkSession, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, start = text_encoder(data.value), TaskContext.get().partitionId(), 0
        for batch in X.slices(batches):
            ids = [np.frombuffer(encode(text or "") + end, "<u4") for text in batch.column(1).to_pylist()]
            ends = start + np.cumsum([0, *map(len, ids)], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), shard, np.int32)), batch.column(0), pa.array(ends[:-1]), pa.array(np.diff(ends)),
                 pa.array(map(to_levels, ids), pa.list_(LEVEL))],
                ["shard", "doc_id", "shard_start", "n_tokens", "levels"])
            start = int(ends[-1])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    ranges = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ranges.mapInArrow(run, STORE.format(id_type)).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``token_bytes``.

    ``token_bytes`` are its ids as little-endian unsigned 32-bit integers.
    """
    store = spark.read.parquet(path)
    # A row per shard, of which there are as many as the write had tasks.
    shards = store.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in X.slices(batches):
            ids = pa.array([from_levels(levels).tobytes() for levels in batch.column(4).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], ids], ["shard", "doc_id", "shard_start", "n_tokens", "token_bytes"])

    id_type = store.schema["doc_id"].dataType.simpleString()
    ids = store.mapInArrow(run, f"shard int, doc_id {id_type}, shard_start bigint, n_tokens bigint, token_bytes binary")
    return ids.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "token_bytes")


def tokens_at(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Random access: ``wanted`` (``doc_id``, ``position``) with the ``token`` there, NULL beyond the ends."""
    rows = wanted.select("doc_id", F.col("position").cast("long")).join(spark.read.parquet(path).select("doc_id", "levels"), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in X.slices(batches):
            found = [token_at(levels, at) for at, levels in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.int64())], ["doc_id", "position", "token"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, position bigint, token bigint")


def token_store_round_trip(spark: SparkSession, root: str, tokenizer_path: str | None = None,
                           path: str | None = None) -> DataFrame:
    """Write the ids of all documents to a store, read them back, and return place, count and checksum."""
    path = path or f"{T.new_run_dir(spark, 'token_store')}/tokens"
    write_tokens(X.documents(spark, root), tokenizer_path or V.tokenizer_path(TOKENIZER), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32"))
