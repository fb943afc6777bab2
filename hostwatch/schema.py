"""Column lists, fixed lookups and feature names shared by every job."""

from __future__ import annotations

# The 26 event columns of a telemetry event, in table order.
EVENT_COLUMNS = [
    "event_id", "timestamp", "host_id", "user_hash", "session_id", "step",
    "parent_process", "process", "event_type", "target", "relation",
    "signed", "notarized", "gatekeeper_bypass", "xprotect_detection",
    "privilege_escalation", "persistence_write", "sensitive_access", "network_beacon",
    "file_write_count", "bytes_out", "command_risk", "scenario", "mitre_technique",
    "label", "data_source",
]

# Event columns that may be absent from an upload; all others are required.
OPTIONAL_COLUMNS = ["relation", "mitre_technique", "data_source"]
REQUIRED_COLUMNS = [c for c in EVENT_COLUMNS if c not in OPTIONAL_COLUMNS]

# The eight 0/1 flags of an event, and the six behaviour flags among them.
FLAG_COLUMNS = [
    "signed", "notarized", "gatekeeper_bypass", "xprotect_detection",
    "privilege_escalation", "persistence_write", "sensitive_access", "network_beacon",
]
BEHAVIOUR_FLAGS = FLAG_COLUMNS[2:]

INT_COLUMNS = ["step", *FLAG_COLUMNS, "label"]
LONG_COLUMNS = ["file_write_count", "bytes_out"]

# Relation verb of each known event type; any other event type "touches".
RELATION_BY_EVENT_TYPE = {
    "exec": "executes",
    "file_read": "reads",
    "file_write": "writes",
    "file_delete": "deletes",
    "network_connect": "connects",
    "auth": "authenticates",
    "gatekeeper_bypass": "bypasses",
    "xprotect_detect": "detects",
}
DEFAULT_RELATION = "touches"
KNOWN_EVENT_TYPES = list(RELATION_BY_EVENT_TYPE)

# Event types whose target is a file in the provenance graph; network_connect targets a domain.
FILE_EVENT_TYPES = ["file_read", "file_write", "file_delete", "gatekeeper_bypass"]

# The eleven session features a detector uses, in weight order.
MODEL_FEATURES = [
    "unsigned_ratio", "not_notarized_ratio",
    "gatekeeper_bypass_count", "xprotect_detection_count", "privilege_escalation_count",
    "persistence_write_count", "sensitive_access_count", "network_beacon_count",
    "max_file_write_count", "log1p_bytes_out", "rare_process_ratio",
]

# The seven provenance-graph features appended by the graph detector.
GRAPH_FEATURES = [
    "graph_node_count", "graph_edge_count", "graph_density",
    "process_influence", "file_influence", "domain_influence", "embedding_energy",
]

# Rule-risk weights per session feature (0-100 scale, clamped).
RULE_RISK_WEIGHTS = {
    "unsigned_ratio": 12.0,
    "not_notarized_ratio": 9.0,
    "gatekeeper_bypass_count": 19.0,
    "xprotect_detection_count": 24.0,
    "privilege_escalation_count": 13.0,
    "persistence_write_count": 12.0,
    "sensitive_access_count": 10.0,
    "network_beacon_count": 9.0,
    "max_file_write_count": 0.10,
    "rare_process_ratio": 3.0,
}

# Per-event command risk: base plus weights of unsigned and behaviour flags, clamped to [0, 1].
COMMAND_RISK_BASE = 0.04
COMMAND_RISK_WEIGHTS = {
    "unsigned": 0.22,
    "gatekeeper_bypass": 0.35,
    "persistence_write": 0.30,
    "sensitive_access": 0.22,
    "network_beacon": 0.20,
}

# Sequence channels of the session tensor, in tensor order.
SEQUENCE_CHANNELS = [*FLAG_COLUMNS, "command_risk"]

# Process names an attacker borrows for steps 0..5 in the mimicry what-if.
MIMICRY_PROCESS_NAMES = ["Browser", "updaterd", "DeskSearch", "backupd", "indexerd", "Browser"]

SESSION_FEATURE_COLUMNS = [
    "session_id", "timestamp", "host_id", "user_hash", "scenario", "label", "event_count",
    "unsigned_ratio", "not_notarized_ratio",
    "gatekeeper_bypass_count", "xprotect_detection_count", "privilege_escalation_count",
    "persistence_write_count", "sensitive_access_count", "network_beacon_count",
    "max_file_write_count", "bytes_out", "rare_process_ratio", "log1p_bytes_out", "rule_risk",
]

DEFAULT_MODEL_NAME = "flat_session"
