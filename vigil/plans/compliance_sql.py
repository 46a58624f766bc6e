"""Reference SQL (DuckDB) for the compliance jobs in :mod:`vigil.plans.compliance_jobs`."""

from vigil.plans.log_sql import AS_OF_SQL

MODELS_CTE = """
models AS (SELECT DISTINCT client_id, model_name FROM (
             SELECT client_id, model_name FROM tracked_predictions
             UNION ALL SELECT client_id, model_name FROM fairness_audits) WHERE model_name IS NOT NULL)
"""

_LATEST = f"""
latest_{{d}} AS (SELECT client_id, model_name, id AS latest_audit_id, timestamp AS audit_ts, metrics FROM fairness_audits
             WHERE timestamp >= {AS_OF_SQL} - INTERVAL {{d}} DAY
             QUALIFY row_number() OVER (PARTITION BY client_id, model_name ORDER BY timestamp DESC, id DESC) = 1)
"""

_DAYS = f"CAST(floor((epoch_us({AS_OF_SQL}) - epoch_us(audit_ts)) / 86400000000.0::DOUBLE) AS BIGINT)"
_DI = (
    "CASE WHEN coalesce(json_valid(metrics), false) AND json_type(metrics) = 'OBJECT' "
    "AND json_type(metrics -> '$.disparate_impact') IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
    "THEN CAST(metrics ->> '$.disparate_impact' AS DOUBLE) END"
)

CHECKS_CTE = (
    MODELS_CTE
    + ","
    + _LATEST.format(d=90)
    + ","
    + _LATEST.format(d=365)
    + f""",
fm AS (
  SELECT m.client_id, m.model_name, l.latest_audit_id,
         CASE WHEN l.latest_audit_id IS NOT NULL THEN {_DAYS} END AS days,
         CAST(CASE WHEN l.latest_audit_id IS NULL THEN 0
              ELSE 100 - CASE WHEN coalesce({_DI}, 0.0) < 0.8::DOUBLE THEN 30 ELSE 0 END
                       - CASE WHEN {_DAYS} > 30 THEN 20 ELSE 0 END - CASE WHEN {_DAYS} > 60 THEN 20 ELSE 0 END END AS INTEGER) AS score
  FROM models m LEFT JOIN latest_90 l USING (client_id, model_name)),
aa AS (
  SELECT m.client_id, m.model_name, l.latest_audit_id,
         CASE WHEN l.latest_audit_id IS NOT NULL THEN {_DAYS} END AS days,
         CAST(CASE WHEN l.latest_audit_id IS NULL THEN 0 WHEN {_DAYS} <= 180 THEN 100 WHEN {_DAYS} <= 270 THEN 80
                   WHEN {_DAYS} <= 365 THEN 60 ELSE 0 END AS INTEGER) AS score,
         l.audit_ts + INTERVAL 365 DAY AS next_due
  FROM models m LEFT JOIN latest_365 l USING (client_id, model_name)),
ir AS (
  SELECT m.client_id, m.model_name, l.latest_audit_id,
         coalesce(json_valid(l.metrics), false) AND json_type(l.metrics) = 'OBJECT' AND json_exists(l.metrics, '$.groups') AS has_groups,
         CASE WHEN l.latest_audit_id IS NULL THEN NULL
              WHEN coalesce(json_valid(l.metrics), false) AND json_type(l.metrics) = 'OBJECT' AND json_exists(l.metrics, '$.groups')
              THEN list_sort(json_keys(l.metrics, '$.groups')) END AS groups
  FROM models m LEFT JOIN latest_90 l USING (client_id, model_name)),
pm AS (
  SELECT m.client_id, m.model_name,
         (SELECT count(*) FROM tracked_predictions t WHERE t.client_id = m.client_id AND t.model_name = m.model_name
            AND t.ts >= {AS_OF_SQL} - INTERVAL 30 DAY) AS predictions_30d,
         (SELECT count(*) FROM drift_alerts d WHERE d.client_id = m.client_id AND d.model_name = m.model_name
            AND d.timestamp >= {AS_OF_SQL} - INTERVAL 30 DAY) AS drift_alerts_30d
  FROM models m),
act AS (
  SELECT m.client_id, m.model_name,
         (SELECT count(*) FROM tracked_predictions t WHERE t.client_id = m.client_id AND t.model_name = m.model_name) AS predictions
  FROM models m),
scores AS (
  SELECT client_id, model_name, 'fairness_monitoring' AS check_name, score, score >= 70 AS passed FROM fm
  UNION ALL SELECT client_id, model_name, 'annual_bias_audit', score, score >= 60 FROM aa
  UNION ALL SELECT client_id, model_name, 'impact_ratios',
                   CAST(CASE WHEN latest_audit_id IS NULL THEN 0 WHEN has_groups THEN 100 ELSE 30 END AS INTEGER),
                   latest_audit_id IS NOT NULL AND has_groups FROM ir
  UNION ALL SELECT client_id, model_name, 'production_monitoring',
                   CAST(CASE WHEN predictions_30d = 0 THEN 0 WHEN drift_alerts_30d > 0 THEN 100 ELSE 70 END AS INTEGER),
                   predictions_30d > 0 FROM pm
  UNION ALL SELECT client_id, model_name, 'performance_tracking', CAST(CASE WHEN predictions > 0 THEN 80 ELSE 0 END AS INTEGER),
                   predictions > 0 FROM act
  UNION ALL SELECT client_id, model_name, 'documentation', CAST(CASE WHEN predictions > 0 THEN 60 ELSE 0 END AS INTEGER),
                   predictions > 0 FROM act)
"""
)

CHECK_FAIRNESS_MONITORING_SQL = (
    "WITH " + CHECKS_CTE + " SELECT client_id, model_name, latest_audit_id, days, score, score >= 70 AS passed FROM fm"
)

CHECK_ANNUAL_AUDIT_SQL = (
    "WITH "
    + CHECKS_CTE
    + " SELECT client_id, model_name, latest_audit_id, days, score, score >= 60 AS passed, next_due FROM aa"
)

CHECK_IMPACT_RATIOS_SQL = (
    "WITH "
    + CHECKS_CTE
    + """
SELECT client_id, model_name, latest_audit_id,
       CAST(CASE WHEN latest_audit_id IS NULL THEN 0 WHEN has_groups THEN 100 ELSE 30 END AS INTEGER) AS score,
       latest_audit_id IS NOT NULL AND has_groups AS passed, groups
FROM ir
"""
)

CHECK_PRODUCTION_MONITORING_SQL = (
    "WITH "
    + CHECKS_CTE
    + """
SELECT client_id, model_name, predictions_30d, drift_alerts_30d,
       CAST(CASE WHEN predictions_30d = 0 THEN 0 WHEN drift_alerts_30d > 0 THEN 100 ELSE 70 END AS INTEGER) AS score,
       predictions_30d > 0 AS passed
FROM pm
"""
)

CHECK_ACTIVITY_EVIDENCE_SQL = (
    "WITH "
    + CHECKS_CTE
    + """
SELECT client_id, model_name, 'performance_tracking' AS check_name, predictions,
       CAST(CASE WHEN predictions > 0 THEN 80 ELSE 0 END AS INTEGER) AS score, predictions > 0 AS passed FROM act
UNION ALL
SELECT client_id, model_name, 'documentation', predictions,
       CAST(CASE WHEN predictions > 0 THEN 60 ELSE 0 END AS INTEGER), predictions > 0 FROM act
"""
)

RESULTS_CTE = (
    CHECKS_CTE
    + """,
catalog AS (SELECT regulation_id, r.requirement_id, r.check_name, r.position, r.weight, r.mandatory
            FROM (SELECT regulation_id, unnest(requirements) AS r FROM regulations WHERE status = 'active')),
results AS (
  SELECT m.client_id, m.model_name, c.regulation_id, c.requirement_id, c.check_name, c.position, c.weight, c.mandatory,
         CAST(coalesce(s.score, 0) AS INTEGER) AS score, coalesce(s.passed, false) AS passed
  FROM models m CROSS JOIN catalog c
  LEFT JOIN scores s ON s.client_id = m.client_id AND s.model_name = m.model_name AND s.check_name = c.check_name),
regs AS (
  SELECT client_id, model_name, regulation_id, sum(weight) AS total_weight,
         CASE WHEN sum(weight) = 0 THEN 0.0 ELSE round(sum(score * weight) / sum(weight)::DOUBLE, 1) END AS score,
         count(*) FILTER (WHERE mandatory AND NOT passed) = 0 AS passed,
         coalesce(list(requirement_id ORDER BY position) FILTER (WHERE mandatory AND NOT passed), []) AS failed_mandatory
  FROM results GROUP BY 1, 2, 3)
"""
)

REQUIREMENT_RESULTS_SQL = "WITH " + RESULTS_CTE + " SELECT * FROM results"

REGULATION_SCORE_SQL = (
    "WITH "
    + RESULTS_CTE
    + " SELECT client_id, model_name, regulation_id, CAST(total_weight AS BIGINT) AS total_weight, score, passed, failed_mandatory FROM regs"
)

COMPLIANCE_REPORT_SQL = (
    "WITH "
    + RESULTS_CTE
    + """,
req AS (SELECT client_id, model_name, count(*) AS requirements_checked, count(*) FILTER (WHERE passed) AS requirements_passed,
               count(*) FILTER (WHERE mandatory AND NOT passed) AS critical_issues FROM results GROUP BY 1, 2),
reg AS (SELECT client_id, model_name,
               CASE WHEN sum(total_weight) = 0 THEN 0.0 ELSE round(sum(score * total_weight) / sum(total_weight)::DOUBLE, 1) END AS overall,
               count(*) FILTER (WHERE passed) AS regulations_passed, count(*) FILTER (WHERE NOT passed) AS regulations_failed
        FROM regs GROUP BY 1, 2)
SELECT client_id, model_name, overall AS overall_score,
       CASE WHEN overall >= 90 THEN 'COMPLIANT' WHEN overall >= 70 THEN 'MOSTLY_COMPLIANT'
            WHEN overall >= 50 THEN 'NEEDS_IMPROVEMENT' ELSE 'NON_COMPLIANT' END AS status,
       requirements_checked, requirements_passed, critical_issues, regulations_passed, regulations_failed
FROM req JOIN reg USING (client_id, model_name)
"""
)

COMPLIANCE_ACTIONS_SQL = (
    "WITH "
    + RESULTS_CTE
    + """,
failed AS (SELECT *, CASE WHEN mandatory THEN 'CRITICAL' ELSE 'MEDIUM' END AS priority FROM results WHERE NOT passed)
SELECT client_id, model_name,
       CAST(row_number() OVER (PARTITION BY client_id, model_name
                               ORDER BY CASE WHEN priority = 'CRITICAL' THEN 0 ELSE 1 END, regulation_id, position, requirement_id) AS INTEGER) AS rank,
       regulation_id, requirement_id, check_name, priority,
       row_number() OVER (PARTITION BY client_id, model_name, priority ORDER BY regulation_id, position, requirement_id) <= 5 AS in_digest
FROM failed
"""
)

APPLICABLE_REGULATIONS_SQL = """
WITH uc AS (SELECT * FROM (VALUES ('hiring'), ('credit_scoring'), ('insurance_claims'), ('lending')) v(use_case)),
app AS (SELECT regulation_id, name, jurisdiction, status, requirements, penalties, unnest(applies_to) AS applies FROM regulations)
SELECT DISTINCT uc.use_case, app.regulation_id, app.name, app.jurisdiction, app.status,
       CAST(len(app.requirements) AS INTEGER) AS n_requirements, app.penalties.max_fine AS max_fine
FROM uc JOIN app ON lower(trim(app.applies)) = lower(trim(uc.use_case))
"""
