"""Reference SQL (DuckDB dialect) of the monitoring jobs, over the tables as views under their names."""

from hostwatch.plans.reference_sql import (BEHAVIOUR, EVENTS_CTE, FEATURES, GRAPH_FEATURES_SQL, RELATION_CASE, ROBUST_ANOMALY_SQL, SCORED_CTE,
                                           SESSION_FEATURES_SQL, SESSIONS_CTE)

GRAPH_VALUES = ["graph_node_count", "graph_edge_count", "graph_density", "process_influence", "file_influence", "domain_influence", "embedding_energy"]


def _values(table: str, keys: str, features: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT {keys}, '{f}' AS feature, CAST(coalesce({f}, 0) AS DOUBLE) AS value FROM {table}" for f in features)


_sums = ", ".join(f"sum(coalesce(e.{f}, 0)) AS {f}_count" for f in BEHAVIOUR)

# Every event is joined with all earlier ones of its session.
ALERT_TURNING_POINT_SQL = f"""WITH {SCORED_CTE},
placed AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY timestamp, step, event_id) AS position FROM marked),
part AS (SELECT o.session_id, o.position, o.event_id, coalesce(avg(1 - e.signed), 0) AS unsigned_ratio, coalesce(avg(1 - e.notarized), 0) AS not_notarized_ratio,
           {_sums}, max(greatest(e.file_write_count, 0)) AS max_file_write_count, ln(1 + CAST(sum(greatest(e.bytes_out, 0)) AS DOUBLE)) AS log1p_bytes_out,
           avg(e.is_rare) AS rare_process_ratio
         FROM placed o JOIN placed e ON o.session_id = e.session_id AND e.position <= o.position GROUP BY ALL),
pv AS ({_values("part", "session_id, position, event_id", FEATURES)}),
ps AS (SELECT session_id, position, event_id, any_value(m.weights[1]) + sum(m.weights[n.i + 1] * (value - m.mean[n.i]) / m.scale[n.i]) AS z
       FROM pv JOIN names n USING (feature) CROSS JOIN model m GROUP BY ALL),
p AS (SELECT *, 1 / (1 + exp(-least(greatest(z, -30), 30))) AS score FROM ps),
quiet AS (SELECT session_id, coalesce(max(position) FILTER (score < 0.95), 0) AS until FROM p GROUP BY 1)
SELECT p.session_id, p.position, p.event_id, before.event_id AS previous_event_id, p.score, round(p.score - before.score, 9) AS change,
  p.position = until + 1 AS turning
FROM p JOIN sc ON p.session_id = sc.session_id AND sc.score >= 0.95 JOIN quiet ON p.session_id = quiet.session_id
LEFT JOIN p before ON before.session_id = p.session_id AND before.position = p.position - 1"""

# Every day is joined with the edges of the last seven.
HOST_GRAPH_GROWTH_SQL = f"""WITH {EVENTS_CTE},
given AS (
  SELECT host_id, CAST(timestamp AS DATE) AS seen, 'process:' || coalesce(parent_process, '') AS source, 'process:' || coalesce(process, '') AS target,
    'spawns' AS relation FROM ev
  UNION SELECT host_id, CAST(timestamp AS DATE), 'process:' || coalesce(process, ''),
    CASE WHEN event_type = 'network_connect' THEN 'domain:'
         WHEN event_type IN ('file_read', 'file_write', 'file_delete', 'gatekeeper_bypass') THEN 'file:' ELSE 'resource:' END || coalesce(target, ''),
    coalesce(relation, {RELATION_CASE.format(et='event_type')}) FROM ev),
days AS (SELECT CAST(unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY)) AS DATE) AS day FROM given),
live AS (SELECT DISTINCT host_id, day, source, target, relation FROM given JOIN days ON day - seen BETWEEN 0 AND 6),
changes AS (SELECT coalesce(n.host_id, b.host_id) AS host_id, coalesce(n.day, b.day + 1) AS day, n.host_id IS NOT NULL AS now, b.host_id IS NOT NULL AS before
            FROM live n FULL JOIN live b ON n.host_id = b.host_id AND n.source = b.source AND n.target = b.target AND n.relation = b.relation AND n.day = b.day + 1),
nodes AS (SELECT host_id, day, count(DISTINCT node) AS n FROM (SELECT host_id, day, source AS node FROM live UNION ALL SELECT host_id, day, target FROM live) GROUP BY 1, 2)
SELECT c.host_id, c.day, count(*) FILTER (now) AS live_edges, coalesce(any_value(n), 0) AS live_nodes, count(*) FILTER (NOT before) AS new_edges,
  count(*) FILTER (NOT now) AS pruned_edges
FROM changes c LEFT JOIN nodes USING (host_id, day) WHERE c.day <= (SELECT max(day) FROM days) GROUP BY 1, 2"""

EQUAL_BUDGET_SQL = f"""WITH s AS ({SESSION_FEATURES_SQL}), g AS ({GRAPH_FEATURES_SQL}), a AS ({ROBUST_ANOMALY_SQL}),
all_values AS (SELECT s.*, g.* EXCLUDE (session_id) FROM s LEFT JOIN g USING (session_id)),
v AS ({_values("all_values", "session_id", FEATURES + GRAPH_VALUES)}),
n AS (SELECT model_id, unnest(feature_names) AS feature, unnest(weights[2:]) AS weight, unnest(mean) AS mean, unnest(scale) AS scale FROM detector_models),
z AS (SELECT CAST(model_id AS VARCHAR) AS detector, session_id, any_value(m.weights[1]) + sum(weight * (value - n.mean) / n.scale) AS value
      FROM n JOIN detector_models m USING (model_id) JOIN v USING (feature) GROUP BY model_id, session_id
      UNION ALL SELECT 'baseline', session_id, anomaly_score FROM a),
r AS (SELECT detector, label, row_number() OVER (PARTITION BY detector, CAST(timestamp AS DATE) ORDER BY round(value, 9) DESC, session_id) AS place,
        greatest(1, 14 * count(*) OVER (PARTITION BY detector, CAST(timestamp AS DATE)) // 100) AS budget FROM z JOIN s USING (session_id)),
c AS (SELECT detector, count(*) AS reviewed, count(*) FILTER (label = 1) AS caught FROM r WHERE place <= budget GROUP BY 1)
SELECT detector, reviewed, caught, caught / reviewed AS precision, caught / greatest((SELECT count(*) FROM s WHERE label = 1), 1) AS recall,
  caught > (SELECT caught FROM c WHERE detector = 'baseline') AS beats_baseline FROM c"""

_tenths = ", ".join(f"CAST({i / 10} AS DOUBLE)" for i in range(11))
DRIFT_MONITOR_SQL = f"""WITH {SESSIONS_CTE},
w AS (SELECT *, CAST(date_trunc('week', timestamp) AS DATE) AS week FROM sf),
v AS ({_values("w", "week, label", FEATURES)}),
b AS (SELECT false AS benign, * FROM v UNION ALL SELECT true, * FROM v WHERE label = 0),
q AS (SELECT benign, feature, unnest(quantile_cont(value, [{_tenths}])) AS edge FROM b WHERE week = (SELECT min(week) FROM w) GROUP BY 1, 2),
e AS (SELECT benign, feature, list_sort(list_distinct(list(round(edge, 9)))) AS edges FROM q GROUP BY 1, 2),
k AS (SELECT benign, feature, week, len(list_filter(edges[2:-2], lambda x: x <= round(value, 9))) AS bin FROM b JOIN e USING (benign, feature)),
grid AS (SELECT benign, feature, week, len(edges) - 1 AS bins, unnest(range(greatest(len(edges) - 1, 1))) AS bin
         FROM e JOIN (SELECT DISTINCT benign, feature, week FROM b) USING (benign, feature)),
n AS (SELECT grid.*, count(k.bin) AS n FROM grid LEFT JOIN k USING (benign, feature, week, bin) GROUP BY ALL),
share AS (SELECT *, (n + 0.5) / (sum(n) OVER (PARTITION BY benign, feature, week) + 0.5 * bins) AS p FROM n),
i AS (SELECT c.benign, c.feature, c.week, CASE WHEN any_value(c.bins) < 2 THEN 0 ELSE sum((c.p - r.p) * ln(c.p / r.p)) END AS psi
      FROM share c JOIN share r ON c.benign = r.benign AND c.feature = r.feature AND c.bin = r.bin AND r.week = (SELECT min(week) FROM w) AND c.week > r.week
      GROUP BY ALL),
t AS (SELECT week, feature, round(max(psi) FILTER (NOT benign), 9) AS psi, round(max(psi) FILTER (benign), 9) AS psi_benign FROM i GROUP BY 1, 2)
SELECT *, CASE WHEN psi <= 0.25 THEN 'stable' WHEN psi_benign > 0.25 THEN 'product change' ELSE 'compromise' END AS verdict FROM t"""

ALL = {
    "alert_turning_point_job": ALERT_TURNING_POINT_SQL,
    "host_graph_growth_job": HOST_GRAPH_GROWTH_SQL,
    "equal_budget_job": EQUAL_BUDGET_SQL,
    "drift_monitor_job": DRIFT_MONITOR_SQL,
}
