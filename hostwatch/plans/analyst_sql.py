"""Reference SQL (DuckDB dialect) of the analysts' jobs, over the tables as views under their names."""

from hostwatch.plans.reference_sql import EVENTS_CTE, SCORED_CTE

ANALYST_VIEW_SQL = f"""WITH {SCORED_CTE},
s AS (SELECT *, CASE WHEN score >= 0.7 THEN 1.0 ELSE 0.0 END AS hit, strftime(timestamp, '%Y-%m-%d %H:00') AS hour
      FROM sc WHERE scenario IN ('benign', 'keychain_theft', 'bulk_upload')),
h AS (SELECT hour, avg(score) AS mean_score, avg(hit) AS alert_rate FROM s GROUP BY hour ORDER BY hour DESC LIMIT 36),
t AS (SELECT count(*) AS n, sum(event_count) AS events, sum(hit) AS alerts, avg(hit) AS rate, count(*) FILTER (label = 1) AS attacks FROM s)
SELECT 'total' AS section, '' AS item, 'sessions' AS metric, CAST(n AS DOUBLE) AS value FROM t WHERE n > 0
UNION ALL SELECT 'total', '', 'events', events FROM t WHERE n > 0
UNION ALL SELECT 'total', '', 'alerts', alerts FROM t WHERE n > 0
UNION ALL SELECT 'total', '', 'queue_rate', rate FROM t WHERE n > 0
UNION ALL SELECT 'total', '', 'attacks', attacks FROM t WHERE n > 0
UNION ALL SELECT 'scenario', scenario, 'alert_rate', avg(hit) FROM s GROUP BY scenario
UNION ALL SELECT 'hour', hour, 'mean_score', mean_score FROM h
UNION ALL SELECT 'hour', hour, 'alert_rate', alert_rate FROM h"""

DETECTOR_QUEUE_SQL = f"""WITH {SCORED_CTE},
q AS (SELECT *, score >= 0.5 AS hit FROM sc),
r AS (SELECT *, row_number() OVER (ORDER BY hit DESC, score DESC, rule_risk DESC, session_id) AS place FROM q)
SELECT CAST(place AS INTEGER) AS rank, session_id, strftime(timestamp, '%Y-%m-%d %H:%M:%S') || ' UTC' AS start, host_id, scenario,
  round_even(score, 3) AS ml_score, round_even(rule_risk, 1) AS rule_risk, hit AS alert
FROM r WHERE place <= 20"""

TECHNIQUE_COVERAGE_SQL = f"""WITH {SCORED_CTE},
pairs AS (SELECT DISTINCT scenario, technique FROM (SELECT scenario, unnest(techniques) AS technique FROM scenario_catalog WHERE is_attack)
          WHERE technique IS NOT NULL),
shown AS (SELECT DISTINCT session_id, scenario, mitre_technique AS technique FROM ev WHERE session_id IS NOT NULL),
counted AS (SELECT p.scenario, p.technique, count(sc.session_id) AS sessions, count(*) FILTER (sc.alert) AS alerted
            FROM pairs p LEFT JOIN shown s ON p.scenario = s.scenario AND p.technique = s.technique
            LEFT JOIN sc ON sc.session_id = s.session_id GROUP BY 1, 2)
SELECT *, CASE WHEN sessions > 0 THEN alerted / sessions END AS alert_rate FROM counted"""

STREAM_LATE_DROP_REPORT_SQL = f"""WITH {EVENTS_CTE},
h AS (SELECT date_trunc('hour', received_at) AS batch_start, max(timestamp) AS latest FROM ev GROUP BY 1),
reached AS (SELECT batch_start, max(latest) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM h),
b AS (SELECT delay, batch_start, seen - to_minutes(delay) AS watermark FROM reached, (VALUES (10), (60), (360), (1440), (2880)) AS d(delay))
SELECT delay AS delay_minutes, batch_start, watermark, count(*) AS events, count(*) FILTER (ev.timestamp < watermark) AS dropped,
  max(CASE WHEN ev.timestamp < watermark THEN epoch_us(watermark) - epoch_us(ev.timestamp) END) / 1e6 AS short_by_s
FROM b JOIN ev ON date_trunc('hour', ev.received_at) = b.batch_start GROUP BY 1, 2, 3"""

ALL = {
    "analyst_view_job": ANALYST_VIEW_SQL,
    "detector_queue": DETECTOR_QUEUE_SQL,
    "technique_coverage": TECHNIQUE_COVERAGE_SQL,
    "stream_late_drop_report": STREAM_LATE_DROP_REPORT_SQL,
}
