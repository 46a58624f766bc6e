"""Reference SQL (DuckDB) for the alert and registry jobs in :mod:`vigil.plans.governance_jobs`."""

from vigil.plans.log_sql import LABELLED_CTE

FOLDED_ALERTS_CTE = """
u AS (SELECT u.*, a.client_id AS owner FROM alert_updates u LEFT JOIN perf_alerts a ON a.id = u.alert_id),
v AS (SELECT *, owner IS NOT NULL AND client_id = owner AND status IN ('acknowledged', 'resolved') AS valid FROM u),
last_valid AS (SELECT alert_id, status FROM v WHERE valid
               QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY ts DESC, update_id DESC) = 1),
last_ack AS (SELECT alert_id, ts, actor FROM v WHERE valid AND status = 'acknowledged'
             QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY ts DESC, update_id DESC) = 1),
last_res AS (SELECT alert_id, ts FROM v WHERE valid AND status = 'resolved'
             QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY ts DESC, update_id DESC) = 1),
rej AS (SELECT alert_id, count(*) AS n FROM v WHERE owner IS NOT NULL AND NOT valid GROUP BY 1),
folded AS (
  SELECT a.id AS alert_id, a.client_id, a.model_name, coalesce(lv.status, a.status) AS status,
         la.ts AS acknowledged_at, la.actor AS acknowledged_by, lr.ts AS resolved_at, coalesce(rej.n, 0) AS n_rejected,
         a.alert_type, a.severity, a.current_value, a.triggered_at
  FROM perf_alerts a LEFT JOIN last_valid lv ON lv.alert_id = a.id LEFT JOIN last_ack la ON la.alert_id = a.id
       LEFT JOIN last_res lr ON lr.alert_id = a.id LEFT JOIN rej ON rej.alert_id = a.id)
"""

UPDATE_ALERT_STATUS_SQL = (
    "WITH "
    + FOLDED_ALERTS_CTE
    + """
SELECT alert_id, client_id, model_name, status, acknowledged_at, acknowledged_by, resolved_at, n_rejected FROM folded
"""
)

LIST_ALERTS_SQL = (
    "WITH "
    + FOLDED_ALERTS_CTE
    + """
SELECT client_id, CAST(row_number() OVER (PARTITION BY client_id ORDER BY triggered_at DESC, alert_id DESC) AS INTEGER) AS rank,
       alert_id, model_name, alert_type, severity, current_value, triggered_at
FROM folded WHERE status = 'active' QUALIFY rank <= 20
"""
)

PORTFOLIO_SUMMARY_SQL = (
    "WITH "
    + LABELLED_CTE
    + ", "
    + FOLDED_ALERTS_CTE
    + """,
vol AS (SELECT client_id, model_name, count(*) AS predictions, count(*) FILTER (WHERE has_outcome) AS outcomes
        FROM labelled WHERE model_name IS NOT NULL GROUP BY 1, 2),
snap AS (SELECT client_id, model_name, accuracy FROM perf_snapshots
         QUALIFY row_number() OVER (PARTITION BY client_id, model_name ORDER BY calculated_at DESC, id DESC) = 1),
act AS (SELECT client_id, model_name, count(*) AS n FROM folded WHERE status = 'active' GROUP BY 1, 2),
per_model AS (
  SELECT v.client_id, v.model_name, 1 AS n_models, v.predictions, v.outcomes, s.accuracy AS latest_accuracy,
         coalesce(act.n, 0) AS active_alerts
  FROM vol v LEFT JOIN snap s USING (client_id, model_name) LEFT JOIN act USING (client_id, model_name)),
both_levels AS (
  SELECT * FROM per_model
  UNION ALL
  SELECT client_id, NULL, count(*), sum(predictions), sum(outcomes), NULL, sum(active_alerts) FROM per_model GROUP BY client_id)
SELECT client_id, model_name, CAST(n_models AS BIGINT) AS n_models, CAST(predictions AS BIGINT) AS predictions,
       CAST(outcomes AS BIGINT) AS outcomes,
       CASE WHEN predictions = 0 THEN 0.0 ELSE round(100.0::DOUBLE * outcomes / predictions, 2) END AS coverage,
       latest_accuracy, CAST(active_alerts AS BIGINT) AS active_alerts
FROM both_levels
"""
)

REGISTRY_CTE = """
reg AS (SELECT * FROM model_events WHERE event = 'register'),
ver AS (SELECT client_id, model_name, version, model_type, ts AS registered_at, metrics FROM reg
        QUALIFY row_number() OVER (PARTITION BY client_id, model_name, version ORDER BY ts, event_id) = 1),
cand AS (
  SELECT client_id, model_name, version, ts, event_id FROM reg WHERE coalesce(is_champion, false)
  UNION ALL
  SELECT p.client_id, p.model_name, p.version, p.ts, p.event_id
  FROM model_events p JOIN ver v ON p.client_id = v.client_id AND p.model_name = v.model_name AND p.version = v.version
  WHERE p.event = 'promote' AND v.registered_at <= p.ts),
champ AS (SELECT client_id, model_name, version AS champion FROM cand
          QUALIFY row_number() OVER (PARTITION BY client_id, model_name ORDER BY ts DESC, event_id DESC) = 1),
state AS (SELECT v.*, CASE WHEN v.version = c.champion THEN 'champion' ELSE 'challenger' END AS status
          FROM ver v LEFT JOIN champ c USING (client_id, model_name))
"""

MODEL_REGISTRY_STATE_SQL = (
    "WITH " + REGISTRY_CTE + " SELECT client_id, model_name, version, model_type, registered_at, status FROM state"
)

_NUM = (
    "CASE WHEN coalesce(json_valid(metrics), false) AND json_type(metrics) = 'OBJECT' "
    "AND json_type(metrics -> '$.{k}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(metrics ->> '$.{k}' AS DOUBLE) END"
)
_CELL = (
    "CASE WHEN coalesce(json_valid(metrics), false) AND json_type(metrics) = 'OBJECT' "
    "AND json_array_length(metrics -> '$.confusion_matrix') = 2 "
    "AND json_array_length(metrics -> '$.confusion_matrix[0]') = 2 "
    "AND json_array_length(metrics -> '$.confusion_matrix[1]') = 2 "
    "THEN CAST(metrics ->> '$.confusion_matrix[{i}][{j}]' AS BIGINT) END"
)

COMPARE_MODELS_SQL = (
    "WITH "
    + REGISTRY_CTE
    + f"""
SELECT client_id, model_name, version, model_type, status,
       {_NUM.format(k='accuracy')} AS accuracy, {_NUM.format(k='precision')} AS precision,
       {_NUM.format(k='recall')} AS recall, {_NUM.format(k='f1_score')} AS f1_score, {_NUM.format(k='roc_auc')} AS roc_auc,
       {_CELL.format(i=0, j=0)} AS tn, {_CELL.format(i=0, j=1)} AS fp, {_CELL.format(i=1, j=0)} AS fn, {_CELL.format(i=1, j=1)} AS tp
FROM state
"""
)

_ERASED = "client_id IN (SELECT client_id FROM tenants WHERE NOT is_active)"
_OF_ERASED_ALERTS = f"alert_id IN (SELECT id FROM perf_alerts WHERE {_ERASED})"
ERASE_TENANTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) FILTER (WHERE {gone}) AS deleted, count(*) FILTER (WHERE NOT coalesce({gone}, false)) AS kept FROM {name}"
    for name, gone in [
        *[
            (name, _ERASED)
            for name in (
                "tenants",
                "tracked_predictions",
                "outcome_reports",
                "model_events",
                "fairness_audits",
                "drift_alerts",
                "perf_snapshots",
                "perf_alerts",
                "model_use_cases",
            )
        ],
        ("alert_updates", f"({_ERASED} OR {_OF_ERASED_ALERTS})"),
    ]
)

SYNC_USAGE_RUN_SQL = """
SELECT client_id, usage_count::BIGINT AS stored_count, coalesce(calls, 0) AS calls, coalesce(calls, usage_count)::BIGINT AS usage_count
FROM tenants LEFT JOIN (SELECT client_id, count(*) AS calls FROM tracked_predictions GROUP BY 1) USING (client_id)
"""
