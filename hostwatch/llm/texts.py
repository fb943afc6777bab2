"""Shared pieces of the text operators: batches of UTF-8 text, word hashes, samples and side tables.

Word rules are stated for ASCII characters and leave all others alone. UTF-8 keeps the two apart, so the rules
work on bytes and no text is decoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hostwatch.sources import tables as T

#: Rows that a task turns into results at once, which bounds the memory of its outputs.
SLICE_ROWS = 512

_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)
#: Longer texts are hashed in parts, cut between words.
_PART_BYTES = 1 << 20


def documents(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, "documents")


def utf8(column: str = "text") -> F.Column:
    """The text as UTF-8 bytes; NULL counts as the empty text."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def held_out(column: str = "doc_id") -> F.Column:
    """True for the quarter of documents that no model learns from: crc32(id as text) mod 4 is 2."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 4 == 2, F.lit(False))


def in_sample(share: F.Column | float, column: str = "doc_id") -> F.Column:
    """True for about ``share`` of all ids, the same ones in every run and for every partitioning."""
    return F.pmod(F.xxhash64(F.col(column), F.lit(17)), F.lit(1 << 30)) < F.lit(1 << 30) * share


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordRule:
    """Which bytes of a text make up words, and whether A-Z counts as a-z."""

    def __init__(self, separators: str, lower: bool):
        fold = bytes(range(256)).lower() if lower else bytes(range(256))
        self._as_words = bytes(32 if chr(b) in separators else fold[b] for b in range(256))
        self._inside = np.array([chr(b) not in separators for b in range(256)])
        self._values = mixed(np.frombuffer(fold, np.uint8).astype(np.uint64) + np.uint64(1))

    def words(self, text: bytes) -> list[bytes]:
        return text.translate(self._as_words).split()

    def hashes(self, text: bytes) -> np.ndarray:
        """A hash for each word: the sum of its bytes' values times the powers of an odd number.

        Running sums over the whole text give all words at once, without making an object of any.
        """
        if len(text) > _PART_BYTES:
            codes = np.frombuffer(text, np.uint8)
            gaps = np.flatnonzero(~self._inside[codes[_PART_BYTES:]])[:1]
            if len(gaps):
                cut = _PART_BYTES + int(gaps[0])
                return np.concatenate([self._hashes(text[:cut]), self.hashes(text[cut:])])
        return self._hashes(text)

    def _hashes(self, text: bytes) -> np.ndarray:
        codes = np.frombuffer(text, np.uint8)
        inside = np.zeros(len(codes) + 2, bool)
        inside[1:-1] = self._inside[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        powers, inverses = _powers(1 << max(16, len(codes).bit_length()))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(self._values[codes] * powers[:len(codes)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * inverses[starts])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = _ODD[0]
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, factor, np.uint64)], dtype=np.uint64) for factor in (base, pow(base, -1, 1 << 64)))


WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Words between white space, as they stand or with A-Z as a-z.
WORDS = WordRule(WHITE_SPACE, lower=False)
LOWER_WORDS = WordRule(WHITE_SPACE, lower=True)
#: Words of digits, letters and non-ASCII characters, with A-Z as a-z.
TERMS = WordRule("".join(chr(b) for b in range(128) if not chr(b).isalnum()), lower=True)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for 64-bit hashes sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def window_hashes(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """A hash for each window of word hashes, made of the words at ``offsets`` from its start."""
    n = max(0, len(words) - offsets[-1])
    total = np.zeros(n, np.uint64)
    for k, at in enumerate(offsets):
        total += words[at:at + n] * np.uint64(_ODD[k % 5] + 2 * k)
    return mixed(total)


def per_group(rows: DataFrame, keys: list[str], judge: Callable[[Iterator[tuple]], Iterable[tuple]], columns: dict[str, pa.DataType]) -> DataFrame:
    """``keys`` and new ``columns``: what ``judge`` makes of each group of ``rows``, which must lie together and in order.

    ``keys`` are the first columns of ``rows``. Groups stream by, so a task holds no more of one than ``judge`` does.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [*first.schema.types[:len(keys)], *columns.values()]
        values = (row for batch in chain([first], batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = ((*key, *row) for key, own in groupby(values, lambda row: row[:len(keys)]) for row in judge(own))
        while some := list(islice(found, SLICE_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], [*keys, *columns])

    return rows.mapInArrow(run, StructType([*(rows.schema[k] for k in keys), *from_arrow_schema(pa.schema(list(columns.items())))]))


def saved(df: DataFrame, folder: str, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table below a run folder of the shared storage and read it back.

    Later stages read the files, so a lost executor never replays what came before, and Spark knows the
    table's size when it picks a join.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
