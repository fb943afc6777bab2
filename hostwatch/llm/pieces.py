"""SentencePiece encoding and decoding of whole documents.

No piece of a whitespace-splitting model holds a word mark after another character, so the segmentation of a
marked word does not depend on its neighbours. Each distinct marked word is segmented once per Python worker,
and a text's ids are the joined ids of its words, in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch.llm import texts as X
from hostwatch.llm import vocabularies as V

MODEL = "piece_bpe_32k.model"
MARK = "▁"
_MARKED = re.compile(r" *[^ ]+| +")


def crossing_pieces(data: bytes) -> list[str]:
    """Pieces with a word mark after another character; with any, words can't be segmented alone."""
    model = V.loaded_pieces(data)
    return [p for i in range(model.get_piece_size()) if re.search(f"[^{MARK}]{MARK}", p := model.id_to_piece(i))]


class PieceEncoder:
    """Segments texts through a table of distinct marked words."""

    def __init__(self, data: bytes):
        self.model = V.loaded_pieces(data)
        self.words = V.ChunkTable(self._ids)  # keyed by the word without its first mark
        self.mark = np.array([self.model.piece_to_id(MARK)], "<i4").tobytes()

    def _ids(self, word: str) -> bytes:
        return np.array(self.model.encode(word), "<i4").tobytes()

    def __call__(self, text: str | None) -> bytes:
        """The ids of one text as little-endian 32-bit integers."""
        if not text:
            return b""
        text = text.replace(MARK, " ")
        words = text.split(" ")
        if "" not in words:
            return b"".join(map(self.words.__getitem__, words))
        marked = _MARKED.findall(" " + text)  # a run of spaces stays with the word after it
        return b"".join(self.mark if word == " " else self.words[word[1:]] for word in marked)


@lru_cache(maxsize=2)
def piece_encoder(data: bytes) -> PieceEncoder:
    """One encoder per model and Python worker, so that its table lasts from task to task."""
    return PieceEncoder(data)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array<int>) of every row: the model's ids of the whole text.

    There are no begin or end ids. NULL and empty texts have no ids; repeated rows stay repeated; other
    columns of ``docs`` are not read.
    """
    model = V.shipped(docs.sparkSession, model_path)
    if crossing := crossing_pieces(model.value):
        raise ValueError(f"pieces cross word marks, so words can't be segmented alone: {crossing[:5]}")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = piece_encoder(model.value)
        for batch in X.slices(batches):
            ids = list(map(encode, batch.column(1).to_pylist()))
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, values)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>")


def decode_documents(encoded_docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, the library's decoding of the ids; no ids decode to the empty text."""
    model = V.shipped(encoded_docs.sparkSession, model_path)
    id_type = encoded_docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = V.loaded_pieces(model.value)
        for batch in X.slices(batches):
            decoded = pieces.decode([x or [] for x in batch.column(1).to_pylist()], num_threads=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(decoded, pa.string())],
                                             ["doc_id", "ids", "text"])

    return encoded_docs.select("doc_id", "ids").mapInArrow(run, f"doc_id {id_type}, ids array<int>, text string")


def piece_round_trip(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Encode and decode every document: number of ids, digest of the ids and digest of the decoded text."""
    path = model_path or V.tokenizer_path(MODEL)
    table = decode_documents(encode_documents(X.documents(spark, root), path), path)
    return table.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
