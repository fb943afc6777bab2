"""Benchmark decontamination: find benchmark windows inside documents, by a prefix-filtered set join.

A window of item words occurs in a document only if all of its shingles do. It is therefore enough to join on
one of them, the rarest in the corpus: the necessary prefix of a full containment. Where that shingle stands
in a document fixes where the window would begin; it must fit between the text's ends, and its words are then
compared one by one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch.llm import texts as X
from hostwatch.llm.similarity import found_in
from hostwatch.sources import tables as T

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Windows that are broadcast at once, about 500 bytes each; further ones take another pass over the documents,
#: whose texts are written again between passes.
BLOCK_WINDOWS = 500_000

SPAN = pa.struct([("first", pa.int32()), ("last", pa.int32())])
FOUND = "n_words bigint, hit_spans array<struct<first int, last int>>, item_ids array<string>"

#: Words of a window to the ids of the items that hold it.
Windows = dict[tuple[bytes, ...], set[str]]


def item_windows(words: list[bytes], size: int = WINDOW_WORDS) -> list[tuple[bytes, ...]]:
    """All runs of ``size`` words; an item of fewer words is one window, one without words has none."""
    return [tuple(words[at:at + size]) for at in range(max(1, len(words) - size + 1))] if words else []


def window_blocks(items: DataFrame, size: int, most: int) -> Iterator[Windows]:
    """The distinct windows of all items, in blocks of bounded size."""
    block: Windows = defaultdict(set)
    rows = items.where("item_id is not null").select(F.col("item_id").cast("string"), X.utf8())
    for item, text in rows.toLocalIterator():
        for window in item_windows(X.TERMS.words(bytes(text)), size):
            block[window].add(item)
        if len(block) >= most:
            yield dict(block)
            block = defaultdict(set)
    if block:
        yield dict(block)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    return X.window_hashes(words, tuple(range(size)))


def document_frequencies(docs: DataFrame, wanted: dict[int, np.ndarray]) -> dict[int, dict[int, int]]:
    """In how many documents each wanted shingle occurs, by shingle length; ``wanted`` has sorted hashes."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {size: np.zeros(len(values), np.int64) for size, values in shared.value.items()}
        for batch in X.slices(batches):
            for text in batch.column(0).to_pylist():
                words = X.TERMS.hashes(text)
                for size, values in shared.value.items():
                    at, found = found_in(values, shingles(words, size))
                    counts[size][X.distinct(at[found])] += 1
        for size, seen in counts.items():
            some = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), size)), pa.array(some), pa.array(seen[some])], ["size", "at", "docs"])

    rows = (docs.select(X.utf8()).mapInArrow(run, "size bigint, at bigint, docs bigint")
            .groupBy("size", "at").agg(F.sum("docs").alias("docs")).collect())
    counts: dict[int, dict[int, int]] = {size: {} for size in wanted}
    for size, at, seen in rows:
        counts[size][int(wanted[size][at])] = seen
    return counts


class WindowIndex:
    """Windows by their rarest shingle; those with a shingle that no document holds are left out."""

    def __init__(self, windows: Windows, counts: dict[int, dict[int, int]]):
        self.windows = [(window, tuple(items)) for window, items in windows.items()]
        self.by_shingle: dict[int, dict[int, list[tuple[int, int]]]] = {size: defaultdict(list) for size in counts}
        for number, (window, _) in enumerate(self.windows):
            size = min(SHINGLE_WORDS, len(window))
            own = shingles(X.TERMS.hashes(b" ".join(window)), size).tolist()
            seen = [counts[size].get(shingle, 0) for shingle in own]
            if min(seen):
                at = min(range(len(own)), key=lambda k: (seen[k], own[k], k))
                self.by_shingle[size][own[at]].append((number, at))
        self.keys = {size: np.array(sorted(found), np.uint64) for size, found in self.by_shingle.items()}

    def occurrences(self, text: bytes, hashes: np.ndarray) -> Iterator[tuple[int, int, tuple[str, ...]]]:
        """First and last word of each window found in a document, and its items."""
        words: list[bytes] = []
        for size, keys in self.keys.items():
            own = shingles(hashes, size)
            for place in np.flatnonzero(found_in(keys, own)[1]).tolist():
                words = words or X.TERMS.words(text)
                for number, offset in self.by_shingle[size][int(own[place])]:
                    window, items = self.windows[number]
                    start = place - offset
                    if 0 <= start <= len(words) - len(window) and tuple(words[start:start + len(window)]) == window:
                        yield start, start + len(window) - 1, items


def window_index(docs: DataFrame, windows: Windows) -> Broadcast:
    hashes = defaultdict(list)
    for window in windows:
        size = min(SHINGLE_WORDS, len(window))
        hashes[size].append(shingles(X.TERMS.hashes(b" ".join(window)), size))
    counts = document_frequencies(docs, {size: np.unique(np.concatenate(h)) for size, h in hashes.items()})
    return docs.sparkSession.sparkContext.broadcast(WindowIndex(windows, counts))


def merged_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def find_benchmark_windows(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                           block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """For every document the words that a benchmark window covers, and the items those windows are from.

    Returns ``doc_id``, ``n_words``, ``hit_spans`` (first and last word, counted from 0, merged) and
    ``item_ids`` (as sorted strings) for each row of ``docs``. NULL and empty texts have no words and no
    hits; items without an id or without words have no windows; repeated items count once.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    table = docs.select("doc_id", X.utf8().alias("text"), F.lit(0).cast("bigint").alias("n_words"),
                        F.array().cast("array<struct<first:int,last:int>>").alias("hit_spans"), F.array().cast("array<string>").alias("item_ids"))

    def searched(table: DataFrame, index: Broadcast | None) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in X.slices(batches):
                sizes, spans, items = [], [], []
                for text, old_spans, old_items in zip(*(batch.column(c).to_pylist() for c in (1, 3, 4))):
                    hashes = X.TERMS.hashes(text)
                    found = list(index.value.occurrences(text, hashes)) if index else []
                    sizes.append(len(hashes))
                    spans.append([{"first": a, "last": b} for a, b in merged_spans(
                        [(s["first"], s["last"]) for s in old_spans] + [(a, b) for a, b, _ in found])])
                    items.append(sorted({*old_items, *(item for *_, own in found for item in own)}))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(SPAN)),
                                                  pa.array(items, pa.list_(pa.string()))], ["doc_id", "text", "n_words", "hit_spans", "item_ids"])

        return table.mapInArrow(run, f"doc_id {id_type}, text binary, {FOUND}")

    folder, index = "", None
    for number, windows in enumerate(window_blocks(items, window_words, block_windows)):
        if index:  # what the block before found is written, so that its index can go
            folder = folder or T.new_run_dir(docs.sparkSession, "decontamination")
            table = X.saved(table, folder, f"block_{number}")
            index.destroy()
        index = window_index(docs, windows)
        table = searched(table, index)
    return (table if index else searched(table, None)).drop("text")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in benchmark windows, and a digest of the items found."""
    found = find_benchmark_windows(X.documents(spark, root), T.read_table(spark, root, "benchmark"))
    hits = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))
