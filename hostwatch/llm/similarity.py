"""Exact Jaccard join of documents on sets of five-word shingles, as a blocked sparse matrix product.

Rows of the incidence matrix are distinct shingle sets, columns are shingles; the product of the matrix with
its transpose holds the overlap of every pair. Three facts keep it small:

* Two sets that link share many of their rarest shingles. So only the first part of each set, in order of
  rarity, enters the matrix, and pairs whose overlap there stays below a bound from their sizes are discarded.
* Most shingles occur in one set only. The columns are dealt out in blocks, and a block keeps a column only if
  two sets share it.
* Copies need no product of their own. Equal sets are one row; sets already connected are not paired again.
* Linked sets differ in few shingles. Outlines of fixed length bound that difference from below, so sets that only
  share a passage are told apart before a pair of them is made.

The remaining pairs are compared exactly. The order of rarity only decides how much work there is, never the
result, so it rests on a list of bounded length.

Sets that link are in one component. So each document's links are counted in a second product, over all pairs of
sets within a component. It is cut into blocks that go to tasks of their own, and gives sums instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hostwatch.llm import texts as X
from hostwatch.llm.components import components
from hostwatch.llm.texts import saved
from hostwatch.sources import tables as T

SHINGLE_WORDS = 5
#: Two sets link if 100 * overlap >= 75 * union, so if 7 * overlap >= 3 * (size + size).
LINKS = "7 * overlap >= 3 * (n + other_n)"
#: Most frequent shingles, which come last in the order of rarity.
FREQUENT = 100_000
#: Rows up to which a table is broadcast in a join, some 50 MB.
BROADCAST_ROWS = 1_000_000
#: Shingles that a task counts at once.
COUNTED_AT_ONCE = 2_000_000
#: Rounds that connect sets by way of one set per column, before all remaining pairs are formed.
STAR_ROUNDS = 1
#: Linked sets must have one shingle in common among their first ones, and another for each so many of their overlap. Fewer
#: make the matrix larger, and with it the rows that a pair takes; more let long sets pair up by chance, where outlines tell little.
OVERLAP_PER_COMMON = 64
#: A set's outline: for each of 512 classes of shingles, whether the set holds an odd number of them.
OUTLINE = [f"outline_{k}" for k in range(8)]
#: A component's sets are dealt out in parts, and each pair of parts is a block. Parts of this many sets will do
PART_SETS = 64
#: until there are so many parts that their blocks keep a cluster busy; then parts grow, since each is sent to all others,
ENOUGH_PARTS = 24
#: up to this many sets or shingles.
MOST_PART_SETS, MOST_PART_SHINGLES = 1024, 1_000_000
#: Columns of a block that are multiplied at once.
COLUMNS_AT_ONCE = 4096


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; a shorter text is one shingle, an empty one none.

    Hashes have 64 bits: among the shingles of two documents a false match has a chance below 1e-12.
    """
    words = X.LOWER_WORDS.hashes(text)
    return X.distinct(X.window_hashes(words, tuple(range(min(SHINGLE_WORDS, len(words)))))) if len(words) else words


def set_key(shingles: np.ndarray) -> int:
    return xxh3_64_intdigest(shingles.tobytes())


def outline(shingles: np.ndarray) -> np.ndarray:
    """Sets whose outlines differ in k bits differ in k shingles or more."""
    bits = 64 * len(OUTLINE)
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def least_overlap(n, other_n):
    """The smallest overlap with which sets of these sizes link."""
    return -(-3 * (n + other_n) // 7)


def needed(overlap):
    """Common shingles that linked sets must have among their first ``size - overlap + needed``."""
    return 1 + overlap // OVERLAP_PER_COMMON


def prefix_length(n: int) -> int:
    overlap = -(-3 * n // 4)
    return min(n, n - overlap + needed(overlap))


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, the size ``n`` and a key ``node`` of its shingle set; no words, no key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in X.slices(batches):
            sets = list(map(shingle_set, batch.column(1).to_pylist()))
            keys = [np.uint64(set_key(s)).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.int64())],
                                             ["doc_id", "n", "node"])

    return docs.select("doc_id", X.utf8()).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n bigint, node bigint")


def frequent_shingles(docs: DataFrame, keep: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, with their counts; each task leaves out what it saw under three times."""
    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        every = np.sort(np.concatenate(sets))
        starts = np.flatnonzero(np.r_[True, every[1:] != every[:-1]]) if len(every) else np.zeros(0, np.int64)
        values, counts = every[starts], np.diff(np.r_[starts, len(every)])
        often = counts > 2
        return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0
        for batch in X.slices(batches):
            sets += map(shingle_set, batch.column(0).to_pylist())
            size += sum(map(len, sets[-batch.num_rows:]))
            if size >= COUNTED_AT_ONCE:
                yield counted(sets)
                sets, size = [], 0
        if sets:
            yield counted(sets)

    rows = (docs.select(X.utf8()).mapInArrow(run, "shingle bigint, docs bigint").groupBy("shingle").agg(F.sum("docs").alias("docs"))
            .orderBy(F.desc("docs"), "shingle").limit(keep).toPandas())
    values, counts = rows["shingle"].to_numpy(np.int64).view(np.uint64), rows["docs"].to_numpy(np.int64)
    order = np.argsort(values)
    return values[order], counts[order]


def found_in(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in ``sorted_values``, and whether it does."""
    if not len(sorted_values):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return at, sorted_values[at] == values


def shared_incidence(docs: DataFrame) -> DataFrame:
    """The matrix: ``shingle``, ``node``, its size ``n`` and the shingle's ``place`` in its order of rarity.

    Only shingles within a set's prefix are entered, and only those that two sets share.
    """
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs))
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fields = [("shingles", np.uint64), ("nodes", np.uint64), ("sizes", np.uint32), ("places", np.uint32)]

    def entries(text: bytes) -> tuple[np.ndarray, ...] | None:
        shingles = shingle_set(text)
        if not len(shingles):
            return None
        at, often = found_in(frequent.value[0], shingles)
        counts = np.where(often, frequent.value[1][at], 0) if often.any() else np.zeros(len(shingles), np.int64)
        first = np.argsort(counts, kind="stable")[:prefix_length(len(shingles))]
        node = np.full(len(first), set_key(shingles), np.uint64)
        # A frequent shingle is known to be shared: its entries need not meet, so they are dealt out by set.
        block = np.where(often[first], node, shingles[first]) % np.uint64(blocks)
        return block, shingles[first], node, np.full(len(first), len(shingles), np.uint32), np.arange(len(first), dtype=np.uint32)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in X.slices(batches):
            rows = [x for x in map(entries, batch.column(0).to_pylist()) if x]
            if rows:
                block, *columns = map(np.concatenate, zip(*rows))
                order = np.argsort(block, kind="stable")
                present, starts = np.unique(block[order], return_index=True)
                parts = [[x.tobytes() for x in np.split(c[order], starts[1:])] for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array(present.astype(np.int64)), *(pa.array(p, pa.binary()) for p in parts)],
                                                 ["block", *(name for name, _ in fields)])

    def shared(block: pa.Table) -> pa.Table:
        shingle, node, size, place = (np.frombuffer(b"".join(block[name].to_pylist()), kind) for name, kind in fields)
        order = np.lexsort((node, shingle))
        shingle, node = shingle[order], node[order]
        new = np.r_[True, (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])]  # equal sets count once
        shingle, node, order = shingle[new], node[new], order[new]
        same = shingle[1:] == shingle[:-1]
        keep = np.r_[same, False] | np.r_[False, same] | found_in(frequent.value[0], shingle)[1]
        return pa.table({"shingle": shingle[keep].view(np.int64), "node": node[keep].view(np.int64),
                         "n": size[order][keep].astype(np.int64), "place": place[order][keep].astype(np.int64)})

    dealt = docs.select(X.utf8()).mapInArrow(deal, "block bigint, " + ", ".join(f"{name} binary" for name, _ in fields))
    return dealt.groupBy("block").applyInArrow(shared, "shingle bigint, node bigint, n bigint, place bigint")


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a table in a join if it has few enough rows; else Spark shuffles both sides."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _beside(fields: list[str], row: str = "") -> list[F.Column]:
    """The fields of another entry of the same column, under names of their own."""
    return [F.col(row + c).alias(f"other_{c}") for c in fields]


def _overlaps(entries: DataFrame, once: F.Column) -> DataFrame:
    """Pairs of sets from pairs of entries in one column: their overlap ``common`` there and the ``bound`` that links need.

    Linked sets share 3/7 of their sizes' sum, so at most 1/7 of it are shingles that only one of them has.
    """
    least, own, theirs = F.expr("(3 * (n + other_n) + 6) div 7"), F.col("n"), F.col("other_n")
    bound = 1 + F.floor(least / OVERLAP_PER_COMMON)
    differing = F.expr(" + ".join(f"bit_count({c} ^ other_{c})" for c in OUTLINE))
    pairs = entries.where(
        (F.col("label") != F.col("other_label")) & once & (least <= F.least(own, theirs)) & (differing <= F.expr("(n + other_n) div 7"))
        & (F.col("place") < own - least + bound) & (F.col("other_place") < theirs - least + bound))
    return (pairs.groupBy(F.least("node", "other_node").alias("u"), F.greatest("node", "other_node").alias("v"))
            .agg(F.count("*").alias("common"), F.min(bound).alias("bound"), F.min(differing).alias("differing")))


def star_pairs(matrix: DataFrame, turn: int) -> DataFrame:
    """Each set with at most two others, out of one set per column that is drawn anew in each turn.

    These are the one with the most similar outline and the one that comes first in the turn's order, which is
    the same for most of a group. What they leave unconnected is left to the remaining pairs. A column whose sets are all
    connected draws none. Windows over the columns do it all with one shuffle of the matrix.
    """
    fields, column = [c for c in matrix.columns if c != "shingle"], Window.partitionBy("shingle")
    hub = F.min(F.struct(F.xxhash64("node", "shingle", F.lit(turn)).alias("rank"), *fields)).over(column)
    still_open = F.min("label").over(column) != F.max("label").over(column)
    drawn = matrix.select("*", hub.alias("hub"), still_open.alias("open")).where("open").select(*fields, *_beside(fields, "hub."))
    ends = F.explode(F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("hub")), F.struct(F.col("v").alias("node"), F.col("u").alias("hub"))))
    chosen = (_overlaps(drawn, F.lit(True)).select(ends.alias("end"), "differing").select("end.*", "differing").groupBy("node")
              .agg(F.min_by("hub", F.struct("differing", "hub")).alias("closest"), F.min_by("hub", F.xxhash64("hub", F.lit(turn))).alias("first")))
    return (chosen.select("node", F.explode(F.array("closest", "first")).alias("hub"))
            .select(F.least("node", "hub").alias("u"), F.greatest("node", "hub").alias("v")).distinct())


def remaining_pairs(matrix: DataFrame) -> DataFrame:
    """All pairs of sets that aren't connected yet; a column's largest component is never paired with itself.

    Both sides of the join read the same shuffled matrix.
    """
    sizes = matrix.groupBy("shingle", "label").agg(F.count("*").alias("sets"))
    main = sizes.groupBy("shingle").agg(F.max_by("label", F.struct("sets", "label")).alias("main"), F.count("*").alias("labels")).where("labels > 1")
    once = (F.col("other_label") == F.col("main")) | (F.col("node") < F.col("other_node"))
    dealt = matrix.repartition("shingle")
    outside = dealt.join(main.select("shingle", "main"), "shingle").where("label != main")
    others = dealt.select("shingle", *_beside([c for c in matrix.columns if c != "shingle"]))
    return _overlaps(outside.join(others, "shingle"), once).where("common >= bound").select("u", "v")


def shingle_sets(docs: DataFrame, keys: DataFrame, matrix: DataFrame) -> DataFrame:
    """``node``, its whole set ``shingles`` and its outline, of sets with enough entries in the matrix to link with any.

    A set may come twice if rows share an id or have none.
    """
    able = matrix.groupBy("node").agg(F.count("*").alias("entries"), F.first("n").alias("n")).where(
        f"entries >= 1 + floor(ceil(0.75 * n) / {OVERLAP_PER_COMMON})").select("node")
    chosen = keys.join(able, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in X.slices(batches):
            sets = [s for s in map(shingle_set, batch.column(0).to_pylist()) if len(s)]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            values = pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))
            nodes = pa.array([np.uint64(set_key(s)).view(np.int64) for s in sets], pa.int64())
            outlines = np.array([outline(s) for s in sets], np.int64).reshape(-1, len(OUTLINE))
            yield pa.RecordBatch.from_arrays([nodes, pa.ListArray.from_arrays(ends, values), *map(pa.array, outlines.T.copy())],
                                             ["node", "shingles", *OUTLINE])

    texts = docs.select("doc_id", X.utf8().alias("text"))
    schema = ", ".join(["node bigint", "shingles array<bigint>", *(f"{c} bigint" for c in OUTLINE)])
    nameless = texts.where("doc_id is null").select("text").mapInArrow(run, schema).join(able, "node", "left_semi").dropDuplicates(["node"])
    return texts.join(_small(chosen), "doc_id").select("text").mapInArrow(run, schema).union(nameless)


def linked(pairs: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """The pairs that link, by their exact overlap."""
    pairs = saved(pairs, folder, "pairs")
    used = _small(pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct())
    sets = sets.join(used, "node", "left_semi")
    one = sets.select(F.col("node").alias("u"), F.col("shingles").alias("a"))
    two = sets.select(F.col("node").alias("v"), F.col("shingles").alias("b"))
    return (pairs.join(one, "u").join(two, "v")
            .select("u", "v", F.size(F.array_intersect("a", "b")).alias("overlap"), F.size("a").alias("n"), F.size("b").alias("other_n"))
            .where(LINKS).select("u", "v"))


def overlap_matrix(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """How many values each set of one list shares with each of the other."""
    values = [np.concatenate(sets) for sets in (one, other)]
    columns = np.intersect1d(*values)
    total = np.zeros((len(one), len(other)), np.int64)
    entries = []
    for sets, own in zip((one, other), values):
        at, found = found_in(columns, own)
        order = np.argsort(at[found], kind="stable")
        entries.append((np.repeat(np.arange(len(sets)), list(map(len, sets)))[found][order], at[found][order]))
    for first in range(0, len(columns), COLUMNS_AT_ONCE):
        halves = []
        for (row, at), n in zip(entries, total.shape):
            own = slice(*np.searchsorted(at, (first, first + COLUMNS_AT_ONCE)))
            half = np.zeros((n, min(COLUMNS_AT_ONCE, len(columns) - first)), np.float32)
            half[row[own], at[own] - first] = 1
            halves.append(half)
        total += (halves[0] @ halves[1].T).astype(np.int64)
    return total


def links_in_block(block: pa.Table) -> pa.Table:
    """``node`` and ``links``: the rows whose sets link with it, over all pairs of a set from either part of a block."""
    nodes, first = np.unique(block["node"].to_numpy(), return_index=True)
    rows, part = (block[name].to_numpy()[first] for name in ("rows", "part"))
    lists = block["shingles"].combine_chunks()
    sets = [lists[int(k)].values.to_numpy() for k in first]
    low = part == part.min()
    one, other = np.flatnonzero(low), np.flatnonzero(~low)
    within = block["low"][0].as_py() == block["high"][0].as_py()
    if within:
        other = one
    elif not len(other):  # no set fell into the other part
        return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
    sizes = np.array(list(map(len, sets)), np.int64)
    link = 7 * overlap_matrix([sets[k] for k in one], [sets[k] for k in other]) >= 3 * (sizes[one][:, None] + sizes[other])
    if within:
        np.fill_diagonal(link, False)
        return pa.table({"node": nodes[one], "links": link @ rows[one]})
    return pa.table({"node": np.r_[nodes[one], nodes[other]], "links": np.r_[link @ rows[other], link.T @ rows[one]]})


def link_counts(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``links``: how many rows have another set that links with it.

    ``groups`` has the ``node``, ``label`` and number of ``rows`` of each set. All pairs within a component are compared.
    """
    sized = groups.where("label is not null").join(sets.select("node", "shingles"), "node")
    parts = F.greatest(F.least(F.ceil(F.col("sets") / PART_SETS), F.lit(ENOUGH_PARTS)), F.ceil(F.col("sets") / MOST_PART_SETS),
                       F.ceil(F.col("size") / MOST_PART_SHINGLES))
    totals = sized.groupBy("label").agg(F.count("*").alias("sets"), F.sum(F.size("shingles")).alias("size")).select("label", parts.alias("parts"))
    dealt = (sized.join(_small(totals), "label").withColumn("part", F.pmod(F.xxhash64("node", F.lit(5)), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
             .select("label", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "rows", "shingles"))
    found = dealt.groupBy("label", "low", "high").applyInArrow(links_in_block, "node bigint, links bigint")
    return found.groupBy("node").agg(F.sum("links").alias("links"))


def similar_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every row.

    Documents link if their shingle sets have a Jaccard similarity of 0.75 or more. ``component_id`` is the smallest
    id that links lead to, and ``n_links`` the number of other rows that the row links with, copies included. NULL
    and empty texts have no shingles and link with nothing. Rows without an id link like any other; a component
    of such rows alone has no id. Side tables go below ``folder``, by default a new one in the shared storage.
    """
    folder = folder or T.new_run_dir(docs.sparkSession, "similarity")
    keys = saved(signatures(docs), folder, "signatures")
    matrix = saved(shared_incidence(docs), folder, "matrix")
    sets = saved(shingle_sets(docs, keys, matrix), folder, "sets")
    # Only sets that can link stay in the matrix.
    matrix = matrix.join(sets.select("node", *OUTLINE).distinct(), "node").withColumn("label", F.col("node"))
    labels = None
    for turn in range(STAR_ROUNDS + 1):
        if labels is not None:
            matrix = matrix.drop("label").join(_small(labels), "node", "left").withColumn("label", F.coalesce("label", "node"))
        pairs = star_pairs(matrix, turn) if turn < STAR_ROUNDS else remaining_pairs(matrix)
        found = saved(linked(pairs, sets, f"{folder}/turn_{turn}"), folder, f"links_{turn}")
        if labels is not None:  # what is connected already counts as one edge per set
            found = found.union(labels.select("node", "label"))
        labels = components(found, f"{folder}/components_{turn}")
    rows = keys.where("node is not null").groupBy("node").agg(F.count("*").alias("rows"))
    groups = saved(rows.join(_small(labels), "node", "left").where("rows > 1 or label is not null"), folder, "groups")
    links = saved(link_counts(groups, sets), folder, "link_counts")
    groups = groups.join(_small(links), "node", "left").select("node", "label", (F.col("rows") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    members = keys.join(_small(groups), "node", "left").withColumn("label", F.coalesce("label", "node"))
    first = members.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return members.join(first, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """The similarity component and number of links of every document."""
    return similar_documents(X.documents(spark, root))
