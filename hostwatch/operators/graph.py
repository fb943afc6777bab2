"""Typed provenance graphs and message-passing features, all as joins and aggregations.

Each event yields a spawn edge (parent -> process) and an action edge (process -> typed target).
Graph features are computed per *graph key* (a session, or a session and a time window) with
three rounds of sparse message passing: ``s <- 0.55 s + 0.45 P s`` where ``P`` is the
row-normalised weighted adjacency. Small graphs are summed up many at a time; no large graph is held in memory.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostwatch import schema
from hostwatch.functions import expressions as X
from hostwatch.operators import graph_blocks as B
from hostwatch.sources.tables import new_run_dir

NODE_TYPES = ["process", "file", "domain", "resource"]
BACK_EDGE_WEIGHT = 0.35
KEEP = 0.55
MIX = 0.45

EDGE_INPUT_COLUMNS = ["timestamp", "step", "parent_process", "process", "event_type", "target", "relation", "label"]


def typed_target(event_type: Column, target: Column) -> Column:
    name = F.coalesce(target, F.lit(""))
    return (
        F.when(event_type == "network_connect", F.concat(F.lit("domain:"), name))
        .when(event_type.isin(*schema.FILE_EVENT_TYPES), F.concat(F.lit("file:"), name))
        .otherwise(F.concat(F.lit("resource:"), name))
    )


def node_type(node: str | Column) -> Column:
    return F.substring_index(X.col(node), ":", 1)


def node_label(node: str | Column) -> Column:
    """Text after the first ':' of a node id."""
    n = X.col(node)
    return F.substring(n, F.instr(n, ":") + 1, F.length(n))


def event_edges(events: DataFrame, keep: list[str]) -> DataFrame:
    """The two edges that each event gives, ``ord`` 0 for the spawn and 1 for the action, with the columns to ``keep``."""
    proc = F.concat(F.lit("process:"), F.coalesce(F.col("process"), F.lit("")))
    parent = F.concat(F.lit("process:"), F.coalesce(F.col("parent_process"), F.lit("")))
    relation = F.coalesce(F.col("relation"), X.relation_for("event_type"))
    spawn = F.struct(parent.alias("source"), proc.alias("target"), F.lit("spawns").alias("relation"), F.lit(0).alias("ord"))
    action = F.struct(proc.alias("source"), typed_target(F.col("event_type"), F.col("target")).alias("target"),
                      relation.alias("relation"), F.lit(1).alias("ord"))
    return events.select(*keep, F.inline(F.array(spawn, action)))


def provenance_edges(per_event: DataFrame, session_ids: list[str] | DataFrame | None = None) -> DataFrame:
    """Distinct (session_id, source, target, relation) edges with their first timestamp and label.

    ``per_event`` holds one row per event with a session. A session-id list filters before the
    edge build (pushed into the scan); a DataFrame of ids is applied as a semi join.
    """
    events = per_event
    if isinstance(session_ids, list):
        events = events.where(F.col("session_id").isin(*session_ids)) if session_ids else events.where(F.lit(False))
    elif session_ids is not None:
        events = events.join(session_ids.select("session_id").distinct(), on="session_id", how="left_semi")
    exploded = event_edges(events, ["session_id", "timestamp", "step", "event_id", "label"])
    first = F.struct("timestamp", "step", "event_id", "ord")
    edges = exploded.groupBy("session_id", "source", "target", "relation").agg(
        F.min_by(F.struct("timestamp", "label"), first).alias("_first"))
    return edges.select(
        "session_id", "source", "target", "relation",
        node_type("source").alias("source_type"), node_type("target").alias("target_type"),
        F.col("_first.timestamp").alias("timestamp"), F.col("_first.label").alias("label"),
    )


def edge_evidence(per_event: DataFrame, alerts: DataFrame) -> DataFrame:
    """Provenance edges of the sessions in ``alerts`` (``session_id``, ``score``) with what stands behind each.

    That is the number of events that give the edge, their earliest and latest time and their attack techniques.
    """
    exploded = event_edges(per_event.join(alerts, "session_id"), ["session_id", "score", "timestamp", "mitre_technique"])
    return exploded.groupBy("session_id", "source", "target", "relation").agg(
        F.first("score").alias("score"), F.count("*").alias("events"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.array_sort(F.collect_set(F.nullif("mitre_technique", F.lit("")))).alias("techniques"))


def graph_growth(events: DataFrame, last_day: Column, keep: int = 7) -> DataFrame:
    """Each host's graph day by day: live edges and nodes, and the edges that are new or pruned.

    ``events`` has one row per event with its ``day``. An edge is live for ``keep`` days from each day on which the host
    gave it. Only days on which something starts or ends are computed; the days between repeat their sums.
    """
    given = event_edges(events, ["host_id", "day"])
    things = given.select("host_id", "day", F.inline(F.array(
        F.struct(F.lit(True).alias("is_edge"), node_id(F.struct("source", "target", "relation")).alias("thing")),
        F.struct(F.lit(False).alias("is_edge"), node_id("source").alias("thing")),
        F.struct(F.lit(False).alias("is_edge"), node_id("target").alias("thing"))))).distinct()
    order = Window.partitionBy("host_id", "is_edge", "thing").orderBy("day")
    seen = things.select("host_id", "is_edge", "day", F.lag("day").over(order).alias("before"), F.lead("day").over(order).alias("after"))
    starts = F.col("before").isNull() | (F.date_add("before", keep) < F.col("day"))
    ends = F.col("after").isNull() | (F.date_add("day", keep) < F.col("after"))
    changes = seen.select("host_id", "is_edge", F.inline(F.array(
        F.struct("day", starts.cast("int").alias("new"), F.lit(0).alias("pruned")),
        F.struct(F.date_add("day", keep).alias("day"), F.lit(0).alias("new"), ends.cast("int").alias("pruned"))))).where(
        (F.col("new") + F.col("pruned") > 0) & (F.col("day") <= last_day))
    edge = lambda c: F.sum(F.when(F.col("is_edge"), F.col(c)).otherwise(0))
    node = F.sum(F.when(F.col("is_edge"), 0).otherwise(F.col("new") - F.col("pruned")))
    daily = changes.groupBy("host_id", "day").agg(edge("new").alias("new_edges"), edge("pruned").alias("pruned_edges"), node.alias("nodes"))
    so_far = Window.partitionBy("host_id").orderBy("day")
    sums = daily.select("host_id", "day", "new_edges", "pruned_edges", F.sum(F.col("new_edges") - F.col("pruned_edges")).over(so_far).alias("live_edges"),
                        F.sum("nodes").over(so_far).alias("live_nodes"), F.lead("day").over(so_far).alias("next"))
    until = F.coalesce(F.date_sub("next", 1), last_day)
    days = sums.select("host_id", F.col("day").alias("changed"), F.explode(F.sequence("day", until)).alias("day"), "live_edges", "live_nodes", "new_edges", "pruned_edges")
    on_day = lambda c: F.when(F.col("day") == F.col("changed"), F.col(c)).otherwise(0).cast("bigint").alias(c)
    return days.select("host_id", "day", "live_edges", "live_nodes", on_day("new_edges"), on_day("pruned_edges")).where("live_edges + pruned_edges > 0")


def graph_degree(edges: DataFrame, limit: int = 10) -> DataFrame:
    """Nodes of the given edges ranked by total degree, outgoing, then node; first ``limit``."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("source").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("target").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")))))
    deg = ends.groupBy("node").agg(F.sum("o").cast("bigint").alias("outgoing"), F.sum("i").cast("bigint").alias("incoming"))
    deg = deg.withColumn("degree", F.col("outgoing") + F.col("incoming"))
    order = [F.col("degree").desc(), F.col("outgoing").desc(), F.col("node").asc()]
    top = deg.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "node", node_type("node").alias("node_type"), node_label("node").alias("label"),
        "outgoing", "incoming", "degree",
    )


def node_id(node: str | Column) -> Column:
    """Fixed-width 128-bit key of a node name (two independent 64-bit hashes).

    Node names can be thousands of characters long; the message-passing joins shuffle and compare
    16 bytes instead. Two distinct names of one graph share a key with probability about 2^-128.
    """
    c = F.col(node) if isinstance(node, str) else node
    return F.concat(_long_bytes(F.xxhash64(c)), _long_bytes(F.xxhash64(F.lit("hostwatch-node"), c)))


def _long_bytes(v: Column) -> Column:
    return F.unhex(F.lpad(F.hex(v), 16, "0"))


def graph_features(edges: DataFrame, key: list[str] | None = None, rounds: int = 3) -> DataFrame:
    """Size, density and message-passing summaries per graph key (default: session_id).

    One shuffle brings each graph's edges together, and tasks sum up blocks of many graphs at once. The summaries are written
    below the shared root, so that whatever reads them several times does not build the graphs again. Only if some graphs
    were too large for a block are their edges read once more, as rows that Spark sorts and spills.
    """
    key, rounds = list(key or ["session_id"]), max(rounds, 1)
    # Nodes need a hash that tells them apart within their graph only. The key is part of it so that sorting settles on it.
    types = F.array(*map(F.lit, NODE_TYPES))
    kind = lambda end: F.coalesce(F.array_position(types, node_type(end)), F.lit(0)).cast("int")
    base = edges.select(*key, F.xxhash64(*key).alias("graph"), F.xxhash64("source", *key).alias("u"), F.xxhash64("target", *key).alias("v"),
                        kind("source").alias("tu"), kind("target").alias("tv"))
    blocks = B.block_summaries(base.repartition(*key).sortWithinPartitions(*key), key, rounds, len(NODE_TYPES), BACK_EDGE_WEIGHT, KEEP, MIX)
    path = f"{new_run_dir(edges.sparkSession, 'graphs')}/summaries"
    blocks.write.parquet(path)
    written = edges.sparkSession.read.schema(blocks.schema).parquet(path)
    summary, large = written.where("graph_node_count is not null"), written.where("graph_node_count is null")
    if not large.isEmpty():
        # At most one graph for every BLOCK_EDGES edges.
        keys = F.broadcast(large.select(F.xxhash64(*key).alias("_graph"), *[F.col(k).alias(f"_{k}") for k in key]))
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key], F.col("graph") == F.col("_graph"))
        summary = summary.union(large_summaries(base.join(keys, same, "left_semi"), key, rounds))
    return summary.select(
        *key, "graph_node_count", "graph_edge_count",
        (F.col("_pairs") / (F.col("graph_node_count") * F.col("graph_node_count"))).cast("double").alias("graph_density"),
        "process_influence", "file_influence", "domain_influence", "embedding_energy",
    )


def large_summaries(edges: DataFrame, key: list[str], rounds: int) -> DataFrame:
    """The same as ``block_summaries`` for graphs of any size, which are never held in memory.

    A row of ``links`` holds the edges between nodes ``a`` and ``b`` in both directions, and each pair has a row for either
    order. So a round that gathers the rows by one end leaves that end's new state where the next round, which gathers by
    the other end, reads it: no state is ever joined to links. Each node also has a link to itself, which brings its own state.
    """
    def link(a: str, b: str, out: int, back: int) -> Column:
        return F.struct(F.col(a).alias("a"), F.col(b).alias("b"), F.col(f"t{b}").alias("t"), F.lit(out).alias("out"), F.lit(back).alias("back"))

    rows = edges.select(*key, F.inline(F.array(link("u", "v", 1, 0), link("v", "u", 0, 1), link("u", "u", 0, 0), link("v", "v", 0, 0))))
    links = rows.groupBy("a", "b", *key).agg(F.sum("out").alias("out"), F.sum("back").alias("back"), F.max("t").alias("t"))
    comps = [f"s_{t}" for t in NODE_TYPES]
    links = links.select("*", *[(F.col("t") == i).cast("double").alias(c) for i, c in enumerate(comps, 1)])
    near, far, out, back = "a", "b", "out", "back"
    own = [F.sum(F.when(F.col("a") == F.col("b"), F.col(c)).otherwise(0.0)) for c in comps]
    for left in reversed(range(rounds)):
        weight = F.col(out) + BACK_EDGE_WEIGHT * F.col(back)
        heard, total = [F.sum(weight * F.col(c)) for c in comps], F.sum(weight)
        if left:
            node = Window.partitionBy(near, *key)
            links = links.select(*key, "a", "b", "out", "back", *[
                (KEEP * o.over(node) + MIX * h.over(node) / total.over(node)).alias(c) for o, h, c in zip(own, heard, comps)])
            near, far, out, back = far, near, back, out
    state = links.groupBy(near, *key).agg(
        F.sum(out).alias("_edges"), F.count_if(weight > 0).alias("_pairs"),
        *[(KEEP * o + MIX * h / total).alias(c) for o, h, c in zip(own, heard, comps)])
    norm = F.sqrt(sum((F.col(c) * F.col(c) for c in comps), F.lit(0.0)))
    return state.groupBy(*key).agg(
        F.count(F.lit(1)).alias("graph_node_count"), F.sum("_edges").alias("graph_edge_count"), F.sum("_pairs").alias("_pairs"),
        F.max("s_process").alias("process_influence"), F.max("s_file").alias("file_influence"), F.max("s_domain").alias("domain_influence"),
        F.avg(norm).alias("embedding_energy"))


def window_edges(edges: DataFrame, length_minutes: int = 10, slide_minutes: int = 5) -> DataFrame:
    """Assign each edge to every sliding window [start, start + length) that holds its timestamp."""
    w = F.window("timestamp", f"{length_minutes} minutes", f"{slide_minutes} minutes")
    return edges.select("*", w.start.alias("window_start"), w.end.alias("window_end"))


def windowed_graph_features(edges: DataFrame, length_minutes: int = 10, slide_minutes: int = 5) -> DataFrame:
    windowed = window_edges(edges, length_minutes, slide_minutes)
    feats = graph_features(windowed, key=["session_id", "window_start", "window_end"])
    return feats.select("session_id", "window_start", "window_end", *schema.GRAPH_FEATURES)


def with_graph_features(sessions: DataFrame, graph: DataFrame) -> DataFrame:
    """Sessions left-joined to graph features; sessions without edges get zeros."""
    joined = sessions.join(graph, on="session_id", how="left")
    return joined.fillna(0, subset=schema.GRAPH_FEATURES)
