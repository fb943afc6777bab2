"""Reference SQL (DuckDB dialect) stating what each query returns.

Each statement reads the tables as views named after them (``host_events``, ``detector_models``,
``scenario_catalog``, ``sensor_records``, ``replay_lines``). They are written independently of the
Spark plans, straight from the definitions, so tests can compare the two. Decimal-looking
constants are cast to DOUBLE so both engines do the same floating-point arithmetic.
"""

from __future__ import annotations

FLAGS = ["signed", "notarized", "gatekeeper_bypass", "xprotect_detection", "privilege_escalation",
         "persistence_write", "sensitive_access", "network_beacon"]
BEHAVIOUR = FLAGS[2:]
FEATURES = ["unsigned_ratio", "not_notarized_ratio", "gatekeeper_bypass_count", "xprotect_detection_count",
            "privilege_escalation_count", "persistence_write_count", "sensitive_access_count",
            "network_beacon_count", "max_file_write_count", "log1p_bytes_out", "rare_process_ratio"]
REQUIRED = ["event_id", "timestamp", "host_id", "user_hash", "session_id", "step", "parent_process", "process",
            "event_type", "target", *FLAGS, "file_write_count", "bytes_out", "command_risk", "scenario", "label"]

# One row per event_id: the earliest delivery.
EVENTS_CTE = """
ev AS (
  SELECT * FROM host_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)"""

RELATION_CASE = """CASE {et}
  WHEN 'exec' THEN 'executes' WHEN 'file_read' THEN 'reads' WHEN 'file_write' THEN 'writes'
  WHEN 'file_delete' THEN 'deletes' WHEN 'network_connect' THEN 'connects' WHEN 'auth' THEN 'authenticates'
  WHEN 'gatekeeper_bypass' THEN 'bypasses' WHEN 'xprotect_detect' THEN 'detects' ELSE 'touches' END"""

_first = "first({c} ORDER BY timestamp, step, event_id) FILTER (WHERE {c} IS NOT NULL)"
_counts = ",\n    ".join(f"CAST(sum(coalesce({f}, 0)) AS BIGINT) AS {f}_count" for f in BEHAVIOUR)

SESSIONS_CTE = EVENTS_CTE + f""",
sev AS (SELECT * FROM ev WHERE session_id IS NOT NULL),
total AS (SELECT count(*) AS n FROM sev WHERE process IS NOT NULL),
common AS (
  SELECT process FROM sev WHERE process IS NOT NULL GROUP BY process
  HAVING count(*) * 50 >= (SELECT n FROM total)
),
marked AS (
  SELECT sev.*, CASE WHEN sev.process IS NOT NULL AND c.process IS NULL THEN 1 ELSE 0 END AS is_rare
  FROM sev LEFT JOIN common c ON sev.process = c.process
),
agg AS (
  SELECT session_id,
    min(timestamp) AS timestamp,
    {_first.format(c='host_id')} AS host_id,
    {_first.format(c='user_hash')} AS user_hash,
    {_first.format(c='scenario')} AS scenario,
    CAST(max(CASE WHEN label <> 0 THEN 1 ELSE 0 END) AS INTEGER) AS label,
    count(*) AS event_count,
    coalesce(avg(1 - signed), 0.0) AS unsigned_ratio,
    coalesce(avg(1 - notarized), 0.0) AS not_notarized_ratio,
    {_counts},
    CAST(max(greatest(file_write_count, 0)) AS BIGINT) AS max_file_write_count,
    CAST(sum(greatest(bytes_out, 0)) AS BIGINT) AS bytes_out,
    CAST(avg(is_rare) AS DOUBLE) AS rare_process_ratio
  FROM marked GROUP BY session_id
),
sf AS (
  SELECT *, ln(1 + CAST(bytes_out AS DOUBLE)) AS log1p_bytes_out,
    least(greatest(
      CAST(12 AS DOUBLE) * unsigned_ratio + CAST(9 AS DOUBLE) * not_notarized_ratio
      + CAST(19 AS DOUBLE) * gatekeeper_bypass_count + CAST(24 AS DOUBLE) * xprotect_detection_count
      + CAST(13 AS DOUBLE) * privilege_escalation_count + CAST(12 AS DOUBLE) * persistence_write_count
      + CAST(10 AS DOUBLE) * sensitive_access_count + CAST(9 AS DOUBLE) * network_beacon_count
      + CAST(0.10 AS DOUBLE) * max_file_write_count + CAST(3 AS DOUBLE) * rare_process_ratio,
    CAST(0 AS DOUBLE)), CAST(100 AS DOUBLE)) AS rule_risk
  FROM agg
)"""

SESSION_COLUMNS = ("session_id, timestamp, host_id, user_hash, scenario, label, event_count, unsigned_ratio, "
                   "not_notarized_ratio, " + ", ".join(f"{f}_count" for f in BEHAVIOUR)
                   + ", max_file_write_count, bytes_out, rare_process_ratio, log1p_bytes_out, rule_risk")

SESSION_FEATURES_SQL = f"WITH {SESSIONS_CTE}\nSELECT {SESSION_COLUMNS} FROM sf"

PROCESS_RARITY_SQL = f"""WITH {EVENTS_CTE},
counted AS (SELECT process, count(*) AS events FROM ev WHERE process IS NOT NULL GROUP BY process),
total AS (SELECT sum(events) AS n FROM counted)
SELECT process, events, events / (SELECT n FROM total) AS share, events * 50 < (SELECT n FROM total) AS rare
FROM counted"""

PARENT_PROCESS_REDERIVE_SQL = f"""WITH {EVENTS_CTE}
SELECT event_id, session_id, step, process,
  CASE WHEN row_number() OVER w = 1 THEN 'launchd' ELSE lag(process) OVER w END AS parent_process
FROM ev WHERE session_id IS NOT NULL
WINDOW w AS (PARTITION BY session_id ORDER BY step, event_id)"""

_risk = ("least(greatest(CAST(0.04 AS DOUBLE) + CAST(0.22 AS DOUBLE) * (1 - coalesce(signed, 1))"
         " + CAST(0.35 AS DOUBLE) * coalesce(gatekeeper_bypass, 0) + CAST(0.30 AS DOUBLE) * coalesce(persistence_write, 0)"
         " + CAST(0.22 AS DOUBLE) * coalesce(sensitive_access, 0) + CAST(0.20 AS DOUBLE) * coalesce(network_beacon, 0),"
         " CAST(0 AS DOUBLE)), CAST(1 AS DOUBLE))")

COMMAND_RISK_SCORE_SQL = f"""WITH {EVENTS_CTE}
SELECT event_id, {_risk} AS risk, command_risk AS delivered, command_risk - {_risk} AS difference FROM ev"""

RELATION_LOOKUP_SQL = f"""WITH {EVENTS_CTE}
SELECT event_id, event_type, coalesce(relation, {RELATION_CASE.format(et='event_type')}) AS relation,
  {RELATION_CASE.format(et='event_type')} AS derived,
  relation = {RELATION_CASE.format(et='event_type')} AS agrees
FROM ev"""

INVESTIGATION_QUEUE_SQL = f"""WITH {SESSIONS_CTE},
q AS (SELECT *, rule_risk / CAST(100 AS DOUBLE) AS score, rule_risk / CAST(100 AS DOUBLE) >= CAST(0.5 AS DOUBLE) AS alert FROM sf)
SELECT CAST(row_number() OVER (ORDER BY alert DESC, score DESC, rule_risk DESC, session_id) AS INTEGER) AS rank,
  session_id, strftime(timezone('UTC', timestamp), '%Y-%m-%d %H:%M:%S') || ' UTC' AS start, host_id, scenario,
  round_even(score, 3) AS score, round_even(rule_risk, 1) AS rule_risk, alert
FROM q ORDER BY alert DESC, score DESC, rule_risk DESC, session_id LIMIT 20"""

_missing = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in REQUIRED)

COVERAGE_PROFILE_SQL = f"""SELECT count(*) AS events, count(DISTINCT event_id) AS distinct_events,
  count(DISTINCT session_id) AS sessions, count(DISTINCT host_id) AS hosts, count(DISTINCT user_hash) AS users,
  count(DISTINCT CASE WHEN label = 1 THEN session_id END) AS attack_sessions,
  CAST(coalesce(sum({_missing}), 0) AS BIGINT) AS missing_values,
  min(timestamp) AS first_event, max(timestamp) AS last_event, count(DISTINCT data_source) AS data_sources
FROM host_events"""

SCENARIO_SESSION_COUNTS_SQL = """SELECT scenario, count(DISTINCT session_id) AS sessions FROM host_events
WHERE session_id IS NOT NULL GROUP BY scenario ORDER BY sessions DESC, scenario"""

_types = ["exec", "file_read", "file_write", "file_delete", "network_connect", "auth", "gatekeeper_bypass", "xprotect_detect"]
EVENT_MIX_SQL = f"""WITH {EVENTS_CTE}
SELECT scenario, {", ".join(f"CAST(sum(CASE WHEN event_type = '{t}' THEN 1 ELSE 0 END) AS BIGINT) AS {t}" for t in _types)},
  CAST(sum(CASE WHEN event_type IN ({", ".join(f"'{t}'" for t in _types)}) THEN 0 ELSE 1 END) AS BIGINT) AS other_types
FROM ev GROUP BY scenario"""

SIGNAL_MATRIX_SQL = f"""WITH {EVENTS_CTE},
s AS (SELECT scenario, {", ".join(f"sum(coalesce({f}, 0)) AS {f}" for f in BEHAVIOUR)} FROM ev GROUP BY scenario)
SELECT c.scenario, {", ".join(f"CAST(coalesce(s.{f}, 0) AS BIGINT) AS {f}" for f in BEHAVIOUR)}
FROM scenario_catalog c LEFT JOIN s ON c.scenario = s.scenario WHERE c.is_attack"""

HOURLY_VOLUME_SQL = f"""WITH {EVENTS_CTE},
h AS (SELECT date_trunc('hour', timestamp) AS hour,
        CAST(sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS BIGINT) AS benign,
        CAST(sum(CASE WHEN label <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS attack
      FROM ev GROUP BY 1 ORDER BY hour DESC LIMIT 24)
SELECT * FROM h ORDER BY hour"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {EVENTS_CTE},
d AS (SELECT date_trunc('hour', timestamp) AS hour,
        (epoch_us(received_at) - epoch_us(timestamp)) / CAST(1000000 AS DOUBLE) AS delay_s FROM ev)
SELECT hour, count(*) AS events, CAST(sum(CASE WHEN delay_s > 600 THEN 1 ELSE 0 END) AS BIGINT) AS late,
  CAST(sum(CASE WHEN delay_s < 0 THEN 1 ELSE 0 END) AS BIGINT) AS early, max(delay_s) AS max_delay_s
FROM d GROUP BY hour"""

_long = " UNION ALL ".join(f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM sf" for f in FEATURES)
_long12 = _long + " UNION ALL SELECT 'rule_risk' AS feature, rule_risk AS value FROM sf"

FEATURE_VARIABILITY_SQL = f"""WITH {SESSIONS_CTE}, long AS ({_long})
SELECT feature, coalesce(stddev_samp(value), 0.0) AS std FROM long GROUP BY feature ORDER BY std DESC, feature"""

FEATURE_SUMMARY_SQL = f"""WITH {SESSIONS_CTE}, long AS ({_long12})
SELECT feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
  max(value) AS max
FROM long GROUP BY feature"""

SCORE_HISTOGRAM_SQL = f"""WITH {SESSIONS_CTE},
r AS (SELECT min(rule_risk) AS lo, max(rule_risk) + CAST(1e-9 AS DOUBLE) AS hi FROM sf),
w AS (SELECT lo, (hi - lo) / CAST(16 AS DOUBLE) AS width FROM r),
b AS (SELECT label, CAST(least(floor((rule_risk - w.lo) / w.width), 15) AS INTEGER) AS bin FROM sf, w),
c AS (SELECT label, bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT l.label, CAST(g.bin AS INTEGER) AS bin FROM (VALUES (0), (1)) l(label), range(16) g(bin))
SELECT CAST(grid.label AS INTEGER) AS label, grid.bin, w.lo + grid.bin * w.width AS bin_start,
  w.lo + grid.bin * w.width + w.width AS bin_end, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid CROSS JOIN w LEFT JOIN c ON grid.label = c.label AND grid.bin = c.bin"""

FILTER_OPTIONS_SQL = f"""WITH {SESSIONS_CTE},
v AS (SELECT DISTINCT 'scenario' AS kind, scenario AS value FROM sf WHERE scenario IS NOT NULL
      UNION SELECT DISTINCT 'host' AS kind, host_id AS value FROM sf WHERE host_id IS NOT NULL)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value COLLATE "C") AS INTEGER) AS position FROM v"""

UPLOAD_SUFFICIENCY_CHECK_SQL = """WITH c AS (
  SELECT 'non_empty' AS "check", count(*) AS value, count(*) > 0 AS pass FROM host_events
  UNION ALL SELECT 'sessions', count(DISTINCT session_id), count(DISTINCT session_id) >= 20 FROM host_events
  UNION ALL SELECT 'hosts', count(DISTINCT host_id), count(DISTINCT host_id) >= 2 FROM host_events
  UNION ALL SELECT 'labels', count(DISTINCT label), count(DISTINCT label) >= 2 FROM host_events
  UNION ALL SELECT 'timestamps', CAST(count(*) FILTER (WHERE timestamp IS NULL) AS BIGINT),
                   count(*) FILTER (WHERE timestamp IS NULL) = 0 FROM host_events)
SELECT "check", CAST(value AS BIGINT) AS value, pass, bool_and(pass) OVER () AS ready FROM c"""

TELEMETRY_PROFILE_JOB_SQL = f"""WITH per_session AS (
  SELECT session_id, count(DISTINCT event_id) AS n FROM host_events WHERE session_id IS NOT NULL GROUP BY session_id),
c AS (
  SELECT 'events' AS "check", count(*) AS value FROM host_events
  UNION ALL SELECT 'distinct_events', count(DISTINCT event_id) FROM host_events
  UNION ALL SELECT 'repeated_event_rows', count(*) - count(DISTINCT event_id) FROM host_events
  UNION ALL SELECT 'sessions', count(DISTINCT session_id) FROM host_events
  UNION ALL SELECT 'hosts', count(DISTINCT host_id) FROM host_events
  UNION ALL SELECT 'users', count(DISTINCT user_hash) FROM host_events
  UNION ALL SELECT 'attack_sessions', count(DISTINCT CASE WHEN label = 1 THEN session_id END) FROM host_events
  UNION ALL SELECT 'missing_values', coalesce(sum({_missing}), 0) FROM host_events
  UNION ALL SELECT 'sessions_not_six', count(*) FROM per_session WHERE n <> 6
  UNION ALL SELECT 'unknown_scenarios', count(DISTINCT scenario) FROM host_events
            WHERE scenario IS NOT NULL AND scenario NOT IN (SELECT scenario FROM scenario_catalog)
  UNION ALL SELECT 'data_sources', count(DISTINCT data_source) FROM host_events
  UNION ALL SELECT 'non_example_domains', count(DISTINCT target) FROM host_events
            WHERE event_type = 'network_connect' AND NOT suffix(target, '.example'))
SELECT "check", CAST(value AS BIGINT) AS value,
  CASE WHEN "check" IN ('repeated_event_rows', 'missing_values', 'sessions_not_six', 'unknown_scenarios',
                        'non_example_domains') THEN value = 0
       WHEN "check" = 'data_sources' THEN value = 1 ELSE value > 0 END AS pass
FROM c"""

BOUNDED_EVIDENCE_SQL = f"""WITH {EVENTS_CTE},
r AS (SELECT host_id, event_id, row_number() OVER (PARTITION BY host_id ORDER BY timestamp, event_id) AS position,
        count(*) OVER (PARTITION BY host_id) AS total FROM ev)
SELECT host_id, event_id, CAST(position AS BIGINT) AS position, CAST(greatest(total - 256, 0) AS BIGINT) AS dropped,
  CAST(least(total, 256) AS BIGINT) AS high_water
FROM r WHERE position <= 256"""

_pick = ("(label = 0 AND CAST(('0x' || substring(sha256('2026:' || event_id), 1, 8)) AS UBIGINT) "
         "/ CAST(4294967296 AS DOUBLE) < CAST(0.34 AS DOUBLE))")
CONCEPT_DRIFT_EVENTS_SQL = f"""WITH {EVENTS_CTE}, p AS (SELECT *, coalesce({_pick}, false) AS drifted FROM ev)
SELECT event_id, session_id, step, label, drifted,
  CASE WHEN drifted THEN 'new-ai-helper' ELSE process END AS process,
  CASE WHEN drifted THEN 1 ELSE signed END AS signed, CASE WHEN drifted THEN 1 ELSE notarized END AS notarized,
  CASE WHEN drifted THEN least(greatest(command_risk + CAST(0.08 AS DOUBLE), CAST(0 AS DOUBLE)), CAST(1 AS DOUBLE))
       ELSE command_risk END AS command_risk,
  CASE WHEN drifted THEN CAST(trunc(bytes_out * CAST(2.3 AS DOUBLE)) AS BIGINT) ELSE bytes_out END AS bytes_out
FROM p"""

MIMICRY_EVENTS_SQL = f"""WITH {EVENTS_CTE}, p AS (SELECT *, coalesce(label = 1, false) AS mimicked FROM ev)
SELECT event_id, label, mimicked, step,
  CASE WHEN mimicked THEN (CASE WHEN step BETWEEN 0 AND 5 THEN
    ['Browser', 'updaterd', 'DeskSearch', 'backupd', 'indexerd', 'Browser'][step + 1] END) ELSE process END AS process,
  CASE WHEN mimicked THEN 1 ELSE signed END AS signed, CASE WHEN mimicked THEN 1 ELSE notarized END AS notarized,
  CASE WHEN mimicked THEN 0 ELSE gatekeeper_bypass END AS gatekeeper_bypass,
  CASE WHEN mimicked THEN 0 ELSE network_beacon END AS network_beacon,
  CASE WHEN mimicked THEN command_risk * CAST(0.52 AS DOUBLE) ELSE command_risk END AS command_risk,
  CASE WHEN mimicked THEN least(file_write_count, 28) ELSE file_write_count END AS file_write_count,
  CASE WHEN mimicked THEN CAST(trunc(bytes_out * CAST(0.35 AS DOUBLE)) AS BIGINT) ELSE bytes_out END AS bytes_out
FROM p"""

_long_id = " UNION ALL ".join(
    f"SELECT session_id, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM sf" for f in FEATURES)

# Scores of the default frozen detector (highest version of the flat model) for every session.
SCORED_CTE = SESSIONS_CTE + f""",
model AS (SELECT * FROM detector_models WHERE model_name = 'flat_session' ORDER BY version DESC, model_id DESC LIMIT 1),
names AS (SELECT unnest(feature_names) AS feature, generate_subscripts(feature_names, 1) AS i FROM model),
long AS ({_long_id}),
z AS (
  SELECT l.session_id, sum(m.weights[n.i + 1] * (l.value - m.mean[n.i]) / m.scale[n.i]) AS s
  FROM long l JOIN names n ON l.feature = n.feature CROSS JOIN model m GROUP BY l.session_id),
scored AS (
  SELECT sf.*, m.model_id,
    1 / (1 + exp(-least(greatest(m.weights[1] + z.s, CAST(-30 AS DOUBLE)), CAST(30 AS DOUBLE)))) AS score,
    m.threshold
  FROM sf JOIN z ON sf.session_id = z.session_id CROSS JOIN model m),
sc AS (SELECT *, score >= threshold AS alert FROM scored)"""

LOGISTIC_SCORES_SQL = f"WITH {SCORED_CTE}\nSELECT session_id, model_id, score, alert FROM sc"

_confusion = """CAST(sum(CASE WHEN label = 1 AND alert THEN 1 ELSE 0 END) AS BIGINT) AS tp,
  CAST(sum(CASE WHEN label <> 1 AND alert THEN 1 ELSE 0 END) AS BIGINT) AS fp,
  CAST(sum(CASE WHEN label <> 1 AND NOT alert THEN 1 ELSE 0 END) AS BIGINT) AS tn,
  CAST(sum(CASE WHEN label = 1 AND NOT alert THEN 1 ELSE 0 END) AS BIGINT) AS fn"""
_rates = """tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
  2 * (tp / greatest(tp + fp, 1)) * (tp / greatest(tp + fn, 1))
    / greatest(tp / greatest(tp + fp, 1) + tp / greatest(tp + fn, 1), CAST(1e-12 AS DOUBLE)) AS f1,
  (tp + tn) / greatest(tp + fp + tn + fn, 1) AS accuracy"""

CONFUSION_METRICS_SQL = f"""WITH {SCORED_CTE}, c AS (SELECT {_confusion} FROM sc)
SELECT tp, fp, tn, fn, {_rates} FROM c"""

_ap = """ranked AS (SELECT label, row_number() OVER (ORDER BY score DESC, session_id) AS rk,
                   sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER (ORDER BY score DESC, session_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pos FROM sc),
ap AS (SELECT coalesce(avg(CASE WHEN label = 1 THEN pos / rk END), 0.0) AS average_precision,
         CAST(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives, count(*) AS sessions FROM ranked)"""

AVERAGE_PRECISION_SQL = f"WITH {SCORED_CTE}, {_ap}\nSELECT average_precision, positives, sessions FROM ap"

THRESHOLD_SWEEP_SQL = f"""WITH {SCORED_CTE}, {_ap},
t AS (SELECT i / CAST(60 AS DOUBLE) AS threshold FROM range(61) r(i)),
c AS (
  SELECT t.threshold,
    CAST(sum(CASE WHEN sc.label = 1 AND sc.score >= t.threshold THEN 1 ELSE 0 END) AS BIGINT) AS tp,
    CAST(sum(CASE WHEN sc.label <> 1 AND sc.score >= t.threshold THEN 1 ELSE 0 END) AS BIGINT) AS fp,
    CAST(sum(CASE WHEN sc.label <> 1 AND sc.score < t.threshold THEN 1 ELSE 0 END) AS BIGINT) AS tn,
    CAST(sum(CASE WHEN sc.label = 1 AND sc.score < t.threshold THEN 1 ELSE 0 END) AS BIGINT) AS fn
  FROM t CROSS JOIN sc GROUP BY t.threshold)
SELECT threshold, tp, fp, tn, fn, {_rates}, (tp + fp) / greatest(tp + fp + tn + fn, 1) AS alert_rate,
  (SELECT average_precision FROM ap) AS average_precision
FROM c"""

OPERATING_POINT_SQL = f"""WITH sweep AS ({THRESHOLD_SWEEP_SQL})
SELECT threshold, precision, recall, f1, alert_rate FROM sweep WHERE alert_rate <= CAST(0.20 AS DOUBLE)
ORDER BY recall DESC, precision DESC, threshold LIMIT 1"""

ALERT_RATE_BY_SCENARIO_SQL = f"""WITH {SCORED_CTE}
SELECT scenario, count(*) AS sessions, avg(CAST(alert AS DOUBLE)) AS alert_rate, avg(score) AS mean_score
FROM sc GROUP BY scenario ORDER BY alert_rate, scenario"""

MEAN_SCORE_BY_SCENARIO_SQL = f"""WITH {SCORED_CTE}
SELECT scenario, count(*) AS sessions, avg(score) AS mean_score FROM sc GROUP BY scenario ORDER BY mean_score DESC, scenario"""

RECALL_BY_SCENARIO_SQL = f"""WITH {SCORED_CTE}
SELECT scenario, count(*) AS attack_sessions, CAST(sum(CAST(alert AS INTEGER)) AS BIGINT) AS detected,
  sum(CAST(alert AS INTEGER)) / count(*) AS recall
FROM sc WHERE label = 1 GROUP BY scenario"""

DASHBOARD_KPIS_SQL = f"""WITH {SCORED_CTE}
SELECT count(*) AS sessions, CAST(sum(event_count) AS BIGINT) AS events,
  CAST(sum(CAST(alert AS INTEGER)) AS BIGINT) AS alerts, avg(CAST(alert AS DOUBLE)) AS queue_rate,
  CAST(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS labelled_attacks
FROM sc"""

HOURLY_SCORES_SQL = f"""WITH {SCORED_CTE},
h AS (SELECT date_trunc('hour', timestamp) AS hour, count(*) AS sessions, avg(score) AS mean_score,
        avg(CAST(alert AS DOUBLE)) AS alert_rate FROM sc GROUP BY 1 ORDER BY hour DESC LIMIT 36)
SELECT * FROM h ORDER BY hour"""

TOP_COEFFICIENTS_SQL = """WITH model AS (
  SELECT * FROM detector_models WHERE model_name = 'flat_session' ORDER BY version DESC, model_id DESC LIMIT 1),
w AS (SELECT unnest(feature_names) AS feature, unnest(weights[2:]) AS weight FROM model)
SELECT CAST(row_number() OVER (ORDER BY abs(weight) DESC, feature) AS INTEGER) AS rank, feature, weight,
  abs(weight) AS abs_weight
FROM w ORDER BY abs(weight) DESC, feature LIMIT 10"""

SEQUENCE_CHANNEL_STATS_SQL = f"""WITH {EVENTS_CTE},
sev AS (SELECT * FROM ev WHERE session_id IS NOT NULL),
dims AS (SELECT count(DISTINCT session_id) * max(n) AS cells FROM (SELECT session_id, count(*) AS n FROM sev GROUP BY 1)),
ch AS ({" UNION ALL ".join(f"SELECT {i} AS channel, '{c}' AS name, CAST(coalesce({c}, 0) AS DOUBLE) AS x FROM sev"
                           for i, c in enumerate(FLAGS))}
       UNION ALL SELECT 8, 'command_risk', command_risk FROM sev),
s AS (SELECT channel, name, sum(x) / (SELECT cells FROM dims) AS mean,
        sqrt(greatest(sum(x * x) / (SELECT cells FROM dims) - pow(sum(x) / (SELECT cells FROM dims), 2), 0)) AS std
      FROM ch GROUP BY channel, name)
SELECT CAST(channel AS INTEGER) AS channel, name, mean, std, CASE WHEN std < CAST(1e-6 AS DOUBLE) THEN 1.0 ELSE std END AS scale
FROM s"""

EDGES_CTE = EVENTS_CTE + f""",
sev AS (SELECT * FROM ev WHERE session_id IS NOT NULL),
raw_edges AS (
  SELECT session_id, 'process:' || coalesce(parent_process, '') AS source, 'process:' || coalesce(process, '') AS target,
    'spawns' AS relation, timestamp, step, event_id, 0 AS ord, label FROM sev
  UNION ALL
  SELECT session_id, 'process:' || coalesce(process, ''),
    CASE WHEN event_type = 'network_connect' THEN 'domain:'
         WHEN event_type IN ('file_read', 'file_write', 'file_delete', 'gatekeeper_bypass') THEN 'file:'
         ELSE 'resource:' END || coalesce(target, ''),
    coalesce(relation, {RELATION_CASE.format(et='event_type')}), timestamp, step, event_id, 1, label FROM sev),
edges AS (
  SELECT session_id, source, target, relation, split_part(source, ':', 1) AS source_type,
    split_part(target, ':', 1) AS target_type, timestamp, label
  FROM raw_edges
  QUALIFY row_number() OVER (PARTITION BY session_id, source, target, relation ORDER BY timestamp, step, event_id, ord) = 1)"""

PROVENANCE_EDGES_SQL = f"WITH {EDGES_CTE}\nSELECT * FROM edges"

# Three rounds of message passing unrolled: s1 = 0.55 s0 + 0.45 P s0, and so on.
_round = """s{n} AS (
  SELECT s.k, s.node,
    CAST(0.55 AS DOUBLE) * s.p + CAST(0.45 AS DOUBLE) * coalesce(m.p, 0) AS p,
    CAST(0.55 AS DOUBLE) * s.f + CAST(0.45 AS DOUBLE) * coalesce(m.f, 0) AS f,
    CAST(0.55 AS DOUBLE) * s.d + CAST(0.45 AS DOUBLE) * coalesce(m.d, 0) AS d,
    CAST(0.55 AS DOUBLE) * s.r + CAST(0.45 AS DOUBLE) * coalesce(m.r, 0) AS r
  FROM s{prev} s LEFT JOIN (
    SELECT pr.k, pr.a AS node, sum(pr.w * t.p) AS p, sum(pr.w * t.f) AS f, sum(pr.w * t.d) AS d, sum(pr.w * t.r) AS r
    FROM prob pr JOIN s{prev} t ON pr.k = t.k AND pr.b = t.node GROUP BY pr.k, pr.a) m
  ON s.k = m.k AND s.node = m.node)"""

GRAPH_CORE = """contrib AS (
  SELECT k, source AS a, target AS b, CAST(1.0 AS DOUBLE) AS w FROM g
  UNION ALL SELECT k, target, source, CAST(0.35 AS DOUBLE) FROM g),
adj AS (SELECT k, a, b, sum(w) AS w FROM contrib GROUP BY ALL),
rs AS (SELECT k, a, sum(w) AS total FROM adj GROUP BY ALL),
prob AS (SELECT adj.k, adj.a, adj.b, adj.w / rs.total AS w FROM adj JOIN rs ON adj.k = rs.k AND adj.a = rs.a),
s0 AS (
  SELECT k, a AS node,
    CAST(split_part(a, ':', 1) = 'process' AS DOUBLE) AS p, CAST(split_part(a, ':', 1) = 'file' AS DOUBLE) AS f,
    CAST(split_part(a, ':', 1) = 'domain' AS DOUBLE) AS d, CAST(split_part(a, ':', 1) = 'resource' AS DOUBLE) AS r
  FROM rs),
""" + ",\n".join(_round.format(n=n, prev=n - 1) for n in (1, 2, 3)) + """,
summary AS (SELECT k, count(*) AS n, max(p) AS process_influence, max(f) AS file_influence, max(d) AS domain_influence,
              avg(sqrt(p * p + f * f + d * d + r * r)) AS embedding_energy FROM s3 GROUP BY k),
ec AS (SELECT k, count(*) AS edges FROM g GROUP BY k),
pc AS (SELECT k, count(*) AS pairs FROM adj GROUP BY k),
gf AS (
  SELECT summary.k, CAST(n AS BIGINT) AS graph_node_count, CAST(edges AS BIGINT) AS graph_edge_count,
    pairs / (n * n) AS graph_density, process_influence, file_influence, domain_influence, embedding_energy
  FROM summary JOIN ec ON summary.k = ec.k JOIN pc ON summary.k = pc.k)"""

GRAPH_FEATURES_SQL = f"""WITH {EDGES_CTE},
g AS (SELECT session_id AS k, source, target FROM edges),
{GRAPH_CORE}
SELECT k AS session_id, graph_node_count, graph_edge_count, graph_density, process_influence, file_influence,
  domain_influence, embedding_energy FROM gf"""

WINDOWED_GRAPH_FEATURES_SQL = f"""WITH {EDGES_CTE},
wins AS (
  SELECT e.*, to_timestamp(floor(epoch(timestamp) / 300) * 300 - o * 300) AS window_start FROM edges e, range(2) r(o)),
g AS (SELECT {{'s': session_id, 'w': window_start}} AS k, source, target FROM wins
      WHERE timestamp < window_start + INTERVAL 10 MINUTE),
{GRAPH_CORE}
SELECT k.s AS session_id, k.w AS window_start, k.w + INTERVAL 10 MINUTE AS window_end, graph_node_count,
  graph_edge_count, graph_density, process_influence, file_influence, domain_influence, embedding_energy FROM gf"""

GRAPH_MEANS_BY_LABEL_SQL = f"""WITH {SESSIONS_CTE}, {EDGES_CTE.replace(EVENTS_CTE + ",", "", 1).replace("sev AS (SELECT * FROM ev WHERE session_id IS NOT NULL),", "", 1)},
g AS (SELECT session_id AS k, source, target FROM edges),
{GRAPH_CORE}
SELECT sf.label, count(*) AS sessions,
  avg(CAST(coalesce(graph_node_count, 0) AS DOUBLE)) AS graph_node_count,
  avg(CAST(coalesce(graph_edge_count, 0) AS DOUBLE)) AS graph_edge_count,
  avg(coalesce(graph_density, 0)) AS graph_density, avg(coalesce(process_influence, 0)) AS process_influence,
  avg(coalesce(file_influence, 0)) AS file_influence, avg(coalesce(domain_influence, 0)) AS domain_influence,
  avg(coalesce(embedding_energy, 0)) AS embedding_energy
FROM sf LEFT JOIN gf ON sf.session_id = gf.k GROUP BY sf.label"""

TOP_CANDIDATE_SESSION_SQL = f"""WITH {SESSIONS_CTE}
SELECT session_id, host_id, rule_risk, label FROM sf WHERE scenario = 'dropper_run'
ORDER BY rule_risk DESC, session_id LIMIT 1"""

ROBUST_ANOMALY_SQL = f"""WITH {SESSIONS_CTE}, long AS ({_long_id}),
med AS (SELECT feature, quantile_cont(value, 0.5) AS m, stddev_pop(value) AS sd FROM long GROUP BY feature),
mad AS (SELECT l.feature, quantile_cont(abs(l.value - med.m), 0.5) AS mad FROM long l JOIN med USING (feature) GROUP BY l.feature),
st AS (SELECT med.feature, m, CASE WHEN mad < CAST(1e-6 AS DOUBLE) THEN sd + CAST(1e-3 AS DOUBLE) ELSE mad END AS mad
       FROM med JOIN mad USING (feature)),
z AS (SELECT l.session_id, least(abs(l.value - st.m) / (CAST(1.4826 AS DOUBLE) * st.mad + CAST(1e-6 AS DOUBLE)), 12) AS z
      FROM long l JOIN st USING (feature)),
d AS (SELECT session_id, sqrt(avg(z * z)) AS d FROM z GROUP BY session_id)
SELECT sf.session_id, sf.label, 1 - exp(-d.d / 3) AS anomaly_score FROM sf JOIN d USING (session_id)"""

CAPACITY_THRESHOLD_SQL = f"""WITH a AS ({ROBUST_ANOMALY_SQL}),
t AS (SELECT quantile_cont(anomaly_score, 0.86) AS threshold FROM a),
c AS (SELECT t.threshold,
        CAST(sum(CASE WHEN label = 1 AND anomaly_score >= t.threshold THEN 1 ELSE 0 END) AS BIGINT) AS tp,
        CAST(sum(CASE WHEN label <> 1 AND anomaly_score >= t.threshold THEN 1 ELSE 0 END) AS BIGINT) AS fp,
        CAST(sum(CASE WHEN label <> 1 AND anomaly_score < t.threshold THEN 1 ELSE 0 END) AS BIGINT) AS tn,
        CAST(sum(CASE WHEN label = 1 AND anomaly_score < t.threshold THEN 1 ELSE 0 END) AS BIGINT) AS fn
      FROM a CROSS JOIN t GROUP BY t.threshold)
SELECT threshold, tp, fp, tn, fn, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
  (tp + fp) / greatest(tp + fp + tn + fn, 1) AS alert_rate FROM c"""

REQUIRED_COLUMNS_CHECK_SQL = f"""WITH h AS (
  SELECT file_name, regexp_split_to_array(regexp_replace(line, '\\r$', ''), ',') AS header FROM replay_lines WHERE line_no = 1),
req AS (SELECT unnest([{", ".join(f"'{c}'" for c in REQUIRED)}]) AS name),
known AS (SELECT unnest([{", ".join(f"'{c}'" for c in [*REQUIRED, 'relation', 'mitre_technique', 'data_source'])}]) AS name),
m AS (SELECT h.file_name, list_sort(list(req.name) FILTER (WHERE NOT list_contains(h.header, req.name))) AS missing
      FROM h CROSS JOIN req GROUP BY h.file_name),
x AS (SELECT h.file_name, list_sort(list_distinct(list(n.name) FILTER (WHERE n.name IS NOT NULL AND n.name NOT IN (SELECT name FROM known)))) AS extra
      FROM h LEFT JOIN (SELECT file_name, unnest(header) AS name FROM h) n USING (file_name) GROUP BY h.file_name)
SELECT m.file_name, coalesce(missing, []) AS missing, coalesce(extra, []) AS extra, len(coalesce(missing, [])) = 0 AS ok
FROM m JOIN x USING (file_name)"""


# Clean event table of the ingest job: accepted rows only, bounded values, earliest delivery.
_flags_ok = " AND ".join(f"{f} IN (0, 1)" for f in FLAGS)
_et = "lower(trim(event_type))"
EVENT_INGEST_JOB_SQL = f"""WITH acc AS (SELECT * FROM host_events WHERE session_id IS NOT NULL AND {_flags_ok}),
cnt AS (SELECT event_id, count(*) AS delivery_count FROM host_events GROUP BY event_id),
firsts AS (SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
SELECT event_id, timestamp, host_id, user_hash, session_id, step, parent_process, process, {_et} AS event_type,
  target, coalesce(relation, {RELATION_CASE.format(et=_et)}) AS relation, {", ".join(FLAGS)},
  greatest(file_write_count, 0) AS file_write_count, greatest(bytes_out, 0) AS bytes_out,
  least(greatest(command_risk, CAST(0 AS DOUBLE)), CAST(1 AS DOUBLE)) AS command_risk, scenario, mitre_technique,
  CASE WHEN label <> 0 THEN 1 ELSE 0 END AS label, data_source, received_at, delivery_count
FROM firsts JOIN cnt USING (event_id)"""


_REGISTRY = {
    "session_features": SESSION_FEATURES_SQL,
    "process_rarity": PROCESS_RARITY_SQL,
    "parent_process_rederive": PARENT_PROCESS_REDERIVE_SQL,
    "command_risk_score": COMMAND_RISK_SCORE_SQL,
    "relation_lookup": RELATION_LOOKUP_SQL,
    "investigation_queue": INVESTIGATION_QUEUE_SQL,
    "coverage_profile": COVERAGE_PROFILE_SQL,
    "scenario_session_counts": SCENARIO_SESSION_COUNTS_SQL,
    "event_mix": EVENT_MIX_SQL,
    "signal_matrix": SIGNAL_MATRIX_SQL,
    "hourly_volume": HOURLY_VOLUME_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "feature_variability": FEATURE_VARIABILITY_SQL,
    "feature_summary": FEATURE_SUMMARY_SQL,
    "score_histogram": SCORE_HISTOGRAM_SQL,
    "filter_options": FILTER_OPTIONS_SQL,
    "upload_sufficiency_check": UPLOAD_SUFFICIENCY_CHECK_SQL,
    "telemetry_profile_job": TELEMETRY_PROFILE_JOB_SQL,
    "bounded_evidence": BOUNDED_EVIDENCE_SQL,
    "concept_drift_events": CONCEPT_DRIFT_EVENTS_SQL,
    "mimicry_events": MIMICRY_EVENTS_SQL,
    "logistic_scores": LOGISTIC_SCORES_SQL,
    "confusion_metrics": CONFUSION_METRICS_SQL,
    "average_precision": AVERAGE_PRECISION_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "operating_point": OPERATING_POINT_SQL,
    "alert_rate_by_scenario": ALERT_RATE_BY_SCENARIO_SQL,
    "mean_score_by_scenario": MEAN_SCORE_BY_SCENARIO_SQL,
    "recall_by_scenario": RECALL_BY_SCENARIO_SQL,
    "dashboard_kpis": DASHBOARD_KPIS_SQL,
    "hourly_scores": HOURLY_SCORES_SQL,
    "top_coefficients": TOP_COEFFICIENTS_SQL,
    "provenance_edges": PROVENANCE_EDGES_SQL,
    "graph_features": GRAPH_FEATURES_SQL,
    "windowed_graph_features": WINDOWED_GRAPH_FEATURES_SQL,
    "graph_means_by_label": GRAPH_MEANS_BY_LABEL_SQL,
    "top_candidate_session": TOP_CANDIDATE_SESSION_SQL,
    "robust_anomaly": ROBUST_ANOMALY_SQL,
    "capacity_threshold": CAPACITY_THRESHOLD_SQL,
    "required_columns_check": REQUIRED_COLUMNS_CHECK_SQL,
    "event_ingest_job": EVENT_INGEST_JOB_SQL,
}


def sql_for(name: str) -> str:
    return _REGISTRY[name]


def all_sql() -> dict[str, str]:
    return dict(_REGISTRY)
