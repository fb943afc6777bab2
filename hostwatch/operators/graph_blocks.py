"""Message passing over blocks of many small graphs at once, as array sums in the tasks that hold their edges."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

#: Edges that a task takes at once, and those of the largest graph that may be part of a block.
BLOCK_EDGES = 200_000

SUMMARY = {"graph_node_count": "bigint", "graph_edge_count": "bigint", "_pairs": "bigint", "process_influence": "double",
           "file_influence": "double", "domain_influence": "double", "embedding_energy": "double"}


def summaries(graph: np.ndarray, ends: np.ndarray, types: np.ndarray, rounds: int, kinds: int, back: float, keep: float, mix: float) -> list[np.ndarray]:
    """The ``SUMMARY`` columns of graphs 0, 1, ...; edge k is in graph ``graph[k]`` (ascending), from ``ends[0, k]`` to ``ends[1, k]``."""
    owner, name = np.tile(graph, 2), ends.ravel()
    order = np.lexsort((name, owner))
    new = np.r_[True, (owner[order][1:] != owner[order][:-1]) | (name[order][1:] != name[order][:-1])]
    node = np.empty(len(order), np.int64)
    node[order] = np.cumsum(new) - 1
    owner, kind, n = owner[order][new], types.ravel()[order][new], int(new.sum())
    u, v = node.reshape(2, -1)
    total = np.bincount(u, minlength=n) + back * np.bincount(v, minlength=n)
    states = [(kind == k).astype(float) for k in range(1, kinds + 1)]
    for _ in range(rounds):
        states = [keep * s + mix * (np.bincount(u, s[v], n) + back * np.bincount(v, s[u], n)) / total for s in states]
    pairs = np.unique(np.r_[u * n + v, v * n + u]) // n
    nodes, first = np.bincount(owner), np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    return [nodes, np.bincount(graph), np.bincount(owner[pairs]), *(np.maximum.reduceat(s, first) for s in states[:3]),
            np.bincount(owner, np.sqrt(sum(s * s for s in states))) / nodes]


def block_summaries(edges: DataFrame, key: list[str], *settings: float) -> DataFrame:
    """A row per graph with its ``key`` and ``SUMMARY``. ``edges`` has ``graph``, a hash of the key, and ends ``u``, ``v`` of types ``tu``, ``tv``.

    All edges of a graph follow each other in one partition. A graph of more than ``BLOCK_EDGES`` edges is passed over: its summary is NULL.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def summed(block: pa.Table) -> Iterator[pa.RecordBatch]:
        graph, u, v, tu, tv = (block[c].to_numpy() for c in ("graph", "u", "v", "tu", "tv"))
        new = np.r_[True, graph[1:] != graph[:-1]]
        first = np.flatnonzero(new)
        size = np.diff(np.r_[first, len(graph)])
        small = size <= BLOCK_EDGES
        found = [pa.nulls(int((~small).sum()))] * len(SUMMARY)
        yield from rows_of(block, first[~small], found)
        if small.any():
            part = np.repeat(small, size)
            found = summaries(np.cumsum(new[part]) - 1, np.stack([u[part], v[part]]), np.stack([tu[part], tv[part]]), *settings)
            yield from rows_of(block, first[small], found)

    def rows_of(block: pa.Table, first: np.ndarray, found: list) -> Iterator[pa.RecordBatch]:
        values = [pa.array(x).cast(pa.int64() if t == "bigint" else pa.float64()) for x, t in zip(found, SUMMARY.values())]
        yield from pa.table([*block.select(key).take(pa.array(first)).columns, *values], [*key, *SUMMARY]).combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows > 2 * BLOCK_EDGES:
                block = pa.Table.from_batches(waiting)
                graph = block["graph"].to_numpy()
                ends = np.flatnonzero(graph[1:] != graph[:-1])
                if len(ends):
                    last = int(ends[-1]) + 1  # the last graph may go on
                    yield from summed(block.slice(0, last))
                    block = block.slice(last)
                # Of a graph that is too large, enough edges stay to tell that it is.
                block = block.slice(0, BLOCK_EDGES + 1)
                waiting, rows = block.to_batches(), block.num_rows
        if rows:
            yield from summed(pa.Table.from_batches(waiting))

    schema = [f"`{c}` {edges.schema[c].dataType.simpleString()}" for c in key] + [f"{c} {t}" for c, t in SUMMARY.items()]
    return edges.select(*key, "graph", "u", "v", "tu", "tv").mapInArrow(run, ", ".join(schema))
