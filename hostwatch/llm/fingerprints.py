"""Document fingerprints: a homomorphic multiset hash of a text's paragraphs.

Every paragraph is hashed to a wide vector, and a text's fingerprint is the sum of its paragraphs' vectors modulo
powers of two. So the order of paragraphs does not count, and a paragraph is inserted or deleted by adding or
subtracting its vector, without reading the rest of the text. A vector has two parts:

* eight random 64-bit numbers of the whole paragraph. Texts with different paragraphs have different sums.
* for each sentence 256 random signs, summed modulo 2**16. The sums' squared distance estimates in how many sentences two
  texts differ, with a standard error of some 9 %.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType
from xxhash import xxh3_128_digest

from hostwatch.llm import texts as X

PARTS = np.dtype([("exact", "<u8", 8), ("signs", "<i2", 256)])
_SENTENCE = re.compile(rb"[^.!?\s][^.!?\n]*")


def paragraph_sum(paragraphs: Iterable[bytes]) -> np.ndarray:
    """The sum of the paragraphs' vectors, as one value of the type ``PARTS``."""
    total = np.zeros((), PARTS)
    paragraphs = list(paragraphs)
    exact = b"".join(blake2b(p, digest_size=64).digest() for p in paragraphs)
    total["exact"] = np.frombuffer(exact, "<u8").reshape(-1, 8).sum(axis=0, dtype=np.uint64)
    sentences = [s for p in paragraphs for s in _SENTENCE.findall(p)]
    bits = np.frombuffer(b"".join(xxh3_128_digest(s, seed) for s in sentences for seed in (0, 1)), np.uint8)
    ones = np.unpackbits(bits).reshape(-1, 256).sum(axis=0, dtype=np.int64)
    total["signs"] = (2 * ones - len(sentences)).astype("<i2")
    return total


def changed(fingerprint: np.ndarray, removed: Iterable[bytes], added: Iterable[bytes]) -> np.ndarray:
    """The fingerprint after some paragraphs were deleted and others inserted, anywhere in the text."""
    less, more = paragraph_sum(removed), paragraph_sum(added)
    total = np.zeros((), PARTS)
    for part in PARTS.names:
        total[part] = fingerprint[part] - less[part] + more[part]
    return total


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Twice the common sentences over the sentences of both texts, estimated; 1 for equal fingerprints."""
    if one.tobytes() == other.tobytes():
        return 1.0
    a, b = (x["signs"].astype(np.float64) for x in (one, other))
    sizes = a @ a + b @ b
    return float(np.clip(2 * (a @ b) / sizes, 0, 1)) if sizes else 0.0


@lru_cache(maxsize=4)
def fingerprint(text: str) -> np.ndarray:
    """The fingerprint of a whole text; the last few are kept, as sorted neighbours are often compared."""
    return paragraph_sum(text.encode().split(b"\n"))


def revised(text: str, revision: str) -> np.ndarray:
    """The fingerprint of a revision, for which only the paragraphs that differ from ``text`` are hashed."""
    old, new = (Counter(t.encode().split(b"\n")) for t in (text, revision))
    return changed(fingerprint(text), (old - new).elements(), (new - old).elements())


def compare_texts(rows: DataFrame, revision: str = "revision", other: str = "other") -> DataFrame:
    """``rows`` with fingerprints of the columns ``text`` and ``revision``, and how alike texts are.

    Adds ``fingerprint``, ``revision_fingerprint`` (binary), ``near_revision`` and ``near_other`` (0 to 1), and leaves out
    the column ``other``. NULL counts as the empty text. Every row stands for itself, so repeated rows are
    compared alike, and an empty table gives an empty one.
    """
    kept = [c for c in rows.columns if c != other]
    texts = rows.select(*kept, other)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in X.slices(batches):
            found = []
            for text, new, beside in zip(*([t or "" for t in batch.column(c).to_pylist()] for c in ("text", revision, other))):
                own, edited = fingerprint(text), revised(text, new)
                found.append((own.tobytes(), edited.tobytes(), likeness(own, edited), likeness(own, fingerprint(beside))))
            columns = list(zip(*found)) or [()] * 4
            types = (pa.binary(), pa.binary(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             [*kept, "fingerprint", "revision_fingerprint", "near_revision", "near_other"])

    new = [("fingerprint", BinaryType()), ("revision_fingerprint", BinaryType()), ("near_revision", DoubleType()), ("near_other", DoubleType())]
    return texts.mapInArrow(run, StructType([*(texts.schema[c] for c in kept), *(StructField(name, kind) for name, kind in new)]))
