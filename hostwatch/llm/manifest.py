"""Merkle manifest of a dataset: one root digest for all rows, a proof for each, and versions by path copying.

The rows of a group (a source, say) are the leaves of one tree, and the groups' roots are the leaves of another, whose
root stands for the dataset. Every 16 consecutive nodes have one parent. A tree is cut into aligned blocks of
4,096 nodes, three levels each: blocks are folded in tasks of their own, and their tops are the nodes of the
next upper table, 4,096 times smaller. So a group may hold any share of the rows.

Trees are persistent. A changed leaf makes a new version, which shares all untouched nodes and copies only the leaf's
ancestors: first those in its block, then those along the block's path through the upper tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from hostwatch.llm.texts import per_group, saved
from hostwatch.sources import tables as T

FAN_OUT = 16
BLOCK_LEVELS = 3
BLOCK_NODES = FAN_OUT ** BLOCK_LEVELS

#: Siblings of a node and of its ancestors, level by level: joined digests to the left and to the right.
Path = list[dict[str, str]]
PATH = "array<struct<left:string,right:string>>"
PATH_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(columns: list[str], replaced: dict[str, Column] | None = None) -> Column:
    """SHA-256 over a row's values, each as its length in bytes, a colon and the value, or ``-`` for NULL."""
    values = [(replaced or {}).get(c, F.col(c)).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(nodes: list[str], alone: bool) -> list[list[str]]:
    """All levels of a block, from its nodes to its top. A tree's only block ends as soon as one node is left."""
    levels = [nodes]
    while len(levels[-1]) > 1 or (not alone and len(levels) <= BLOCK_LEVELS):
        below = levels[-1]
        levels.append([digest("".join(below[at:at + FAN_OUT])) for at in range(0, len(below), FAN_OUT)])
    return levels


def siblings(levels: list[list[str]], at: int) -> Path:
    """The path of a block's node up to the block's top."""
    path = []
    for level in levels[:-1]:
        first = at - at % FAN_OUT
        path.append({"left": "".join(level[first:at]), "right": "".join(level[at + 1:first + FAN_OUT])})
        at //= FAN_OUT
    return path


def copied_path(node: str, path: Path) -> list[str]:
    """A version's own nodes: the new leaf and the copies of its ancestors. All others are shared."""
    nodes = [node]
    for beside in path:
        nodes.append(digest(beside["left"] + nodes[-1] + beside["right"]))
    return nodes


def numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with their ``place``, from 0, within their ``tree`` in the given order.

    Rows are sorted in ranges, so a large tree spreads over many tasks. Each task numbers what it has of a tree. What
    earlier tasks had of it is added, for at most one tree per task.
    """
    keys = ["tree", *order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, tree, place = TaskContext.get().partitionId(), object(), 0
        for batch in batches:
            places = []
            for one in batch.column("tree").to_pylist():
                tree, place = one, place + 1 if one == tree else 0
                places.append(place)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([task] * len(places), pa.int64()), pa.array(places, pa.int64())],
                                             [*batch.schema.names, "task", "place"])

    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    schema = StructType([*ranges.schema.fields, StructField("task", LongType()), StructField("place", LongType())])
    rows = saved(ranges.mapInArrow(run, schema), folder, "numbered")
    parts = rows.groupBy("tree", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select(F.col("tree").alias("of"), F.col("task").alias("in"), F.sum("n").over(before).alias("before")).where("before > 0")
    same = F.col("tree").eqNullSafe(F.col("of")) & (F.col("task") == F.col("in"))
    return (rows.join(F.broadcast(earlier), same, "left").withColumn("place", F.col("place") + F.coalesce("before", F.lit(0)))
            .drop("task", "of", "in", "before"))


def blocks(nodes: DataFrame, above: DataFrame | None = None) -> DataFrame:
    """``nodes`` block by block and in order; with ``above``, each block's row of that table comes before its nodes."""
    rows = nodes.withColumn("block", F.floor(F.col("place") / BLOCK_NODES).cast("bigint"))
    columns = ["tree", "block", *(c for c in rows.columns if c not in ("tree", "block"))]
    if above is not None:
        rows = rows.unionByName(above, allowMissingColumns=True)
        columns += [c for c in above.columns if c not in columns]
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").select(columns)


def levels_of(block: int, nodes: list[str]) -> list[list[str]]:
    """A block's levels. A full first block has three in any case, so it need not know whether others follow."""
    return fold(nodes, alone=block == 0)


def build(nodes: DataFrame, folder: str) -> DataFrame:
    """``tree``, its ``top`` and, for every ``block`` of 4,096 ``nodes``, the ``path`` from the block's top to the tree's.

    ``nodes`` have a ``tree``, a ``place`` and a digest ``node``. Each pass writes one upper table.
    """
    def top(rows: Iterator[tuple]) -> Iterator[tuple]:
        numbers, digests = zip(*((block, node) for _, block, _, node in rows))
        yield levels_of(numbers[0], list(digests))[-1]

    tables = [nodes]
    for level in count():
        tops = per_group(blocks(tables[-1].select("tree", "place", "node")), ["tree", "block"], top, {"node": pa.string()})
        tables.append(saved(tops.withColumnRenamed("block", "place"), folder, f"level_{level}"))
        if not tables[-1].where("place > 0").limit(1).count():
            break
    paths = tables[-1].select("tree", F.col("place").alias("block"), F.col("node").alias("top"), F.array().cast(PATH).alias("path"))
    for level, table in enumerate(reversed(tables[1:-1])):
        paths = saved(node_paths(table, paths).select("tree", F.col("place").alias("block"), "top", "path"), folder, f"paths_{level}")
    return paths


def node_paths(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Each of ``nodes`` with the ``top`` of its tree and its ``path`` there; ``paths`` are those of the blocks' tops."""
    def judge(rows: Iterator[tuple]) -> Iterator[tuple]:
        _, block, _, _, top, rest = next(rows)
        places, digests = zip(*(row[2:4] for row in rows))
        levels = levels_of(block, list(digests))
        return ((place, top, siblings(levels, at) + rest) for at, place in enumerate(places))

    rows = blocks(nodes.select("tree", "place", "node"), paths.select("tree", "block", "top", "path"))
    return per_group(rows, ["tree", "block"], judge, {"place": pa.int64(), "top": pa.string(), "path": PATH_TYPE}).drop("block")


def manifest(rows: DataFrame, group: str, order: str, folder: str | None = None) -> DataFrame:
    """The manifest of ``rows``, with the version that each row's changed leaf makes.

    ``rows`` have the columns ``group`` and ``order``, a digest ``leaf``, and a digest ``changed``, NULL where nothing
    changed. Adds the ``subroot`` of the row's group, the ``root``, ``proof_sha256`` (SHA-256 of all siblings on the way to
    the root) and ``nodes``, the version's own nodes from the leaf up to its root. Rows without a change get the nodes that
    their leaf itself leads to.

    Groups and rows without a name or id come first; repeated rows are leaves of their own, in the order of their
    digests. No rows have no manifest. Only the named columns are kept, whatever others there are.
    """
    folder = folder or T.new_run_dir(rows.sparkSession, "manifest")
    leaves = rows.select(F.col(group).alias("tree"), F.col(order).alias("id"), F.col("leaf").alias("node"), "changed")
    leaves = numbered(leaves, ["id", "node"], f"{folder}/leaves")
    groups = build(leaves.select("tree", "place", "node"), f"{folder}/groups")
    subroots = groups.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("id"), F.col("top").alias("node"))
    subroots = numbered(subroots, ["id"], f"{folder}/subroots")
    upper = node_paths(subroots.select("tree", "place", "node"), build(subroots.select("tree", "place", "node"), f"{folder}/dataset"))
    upper = subroots.join(upper.select("place", F.col("top").alias("root"), F.col("path").alias("rest")), "place")
    paths = groups.join(upper.select(F.col("id").alias("of"), "root", "rest"), F.col("tree").eqNullSafe(F.col("of"))).select(
        "tree", "block", "top", "root", F.concat("path", "rest").alias("path"))

    def judge(rows: Iterator[tuple]) -> Iterator[tuple]:
        _, block, *_, top, root, path = next(rows)
        own = [row[3:6] for row in rows]
        levels = levels_of(block, [leaf for _, leaf, _ in own])
        for at, (key, leaf, changed) in enumerate(own):
            beside = siblings(levels, at) + path
            yield key, leaf, changed, top, root, digest("".join(b["left"] + b["right"] for b in beside)), copied_path(changed or leaf, beside)

    text = pa.string()
    columns = {order: to_arrow_type(rows.schema[order].dataType), "leaf": text, "changed": text, "subroot": text, "root": text, "proof_sha256": text,
               "nodes": pa.list_(text)}
    found = per_group(blocks(leaves.select("tree", "place", "id", "node", "changed"), paths), ["tree", "block"], judge, columns)
    return found.select(F.col("tree").alias(group), *columns)
