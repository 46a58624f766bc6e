"""Reference SQL (DuckDB, views named after the tables) for the prediction-log jobs in
:mod:`vigil.plans.log_jobs`. Tests compare the jobs with these statements."""

AS_OF_SQL = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

# Class of a JSON prediction or outcome text {x}: first present key among class,
# label, prediction, outcome, result; else the value of a one-key object; JSON null
# reads 'none'; lower-cased; text that is not a JSON object gives NULL.
CLASS_OF_SQL = """(CASE
  WHEN NOT coalesce(json_valid({x}), false) THEN NULL
  WHEN json_type({x}) <> 'OBJECT' THEN NULL
  WHEN json_exists({x}, '$.class') THEN lower(coalesce({x} ->> '$.class', 'none'))
  WHEN json_exists({x}, '$.label') THEN lower(coalesce({x} ->> '$.label', 'none'))
  WHEN json_exists({x}, '$.prediction') THEN lower(coalesce({x} ->> '$.prediction', 'none'))
  WHEN json_exists({x}, '$.outcome') THEN lower(coalesce({x} ->> '$.outcome', 'none'))
  WHEN json_exists({x}, '$.result') THEN lower(coalesce({x} ->> '$.result', 'none'))
  WHEN len(json_keys({x})) = 1 THEN lower(coalesce(json_extract_string({x}, '$."' || json_keys({x})[1] || '"'), 'none'))
END)"""

IS_OBJECT_SQL = "(coalesce(json_valid({x}), false) AND json_type({x}) = 'OBJECT')"

# A fully written decimal number (no surrounding spaces) as a double, else NULL.
NUMBER_OF_SQL = (
    "(CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST({x} AS DOUBLE) END)"
)

# The value of key {k} of a JSON object {x} as text, numbers as written: they are read as
# strings between noncharacters, which are then removed.
VALUE_AS_WRITTEN_SQL = (
    """regexp_replace(json_extract_string(regexp_replace({x}, '(":\\s*)(-?[0-9][0-9.eE+-]*)', '\\1"\ufdd0\\2\ufdd0"', 'g'), """
    """'$."' || {k} || '"'), '"?\ufdd0"?', '', 'g')"""
)

EXTRACT_CLASS_SQL = f"SELECT id, {CLASS_OF_SQL.format(x='prediction')} AS predicted_class FROM tracked_predictions"

EXTRACT_FEATURE_SQL = f"""
WITH k AS (
  SELECT id, client_id, model_name, features, unnest(json_keys(features)) AS feature
  FROM tracked_predictions WHERE {IS_OBJECT_SQL.format(x='features')}),
v AS (SELECT id, client_id, model_name, feature, {VALUE_AS_WRITTEN_SQL.format(x='features', k='feature')} AS value_text FROM k)
SELECT id, client_id, model_name, feature, value_text, {NUMBER_OF_SQL.format(x='value_text')} AS value_number
FROM v WHERE value_text IS NOT NULL
"""

VALIDATE_REQUIRED_SQL = f"""
SELECT id, missing, len(missing) = 0 AS valid FROM (
  SELECT id,
         CASE WHEN {IS_OBJECT_SQL.format(x='features')}
              THEN list_filter([CASE WHEN NOT json_exists(features, '$.age') THEN 'age' END,
                                CASE WHEN NOT json_exists(features, '$.region') THEN 'region' END], lambda x: x IS NOT NULL)
              ELSE ['age', 'region'] END AS missing
  FROM tracked_predictions)
"""

BUCKETIZE_AGE_SQL = f"""
WITH a AS (
  SELECT id, CASE WHEN {IS_OBJECT_SQL.format(x='features')} THEN {NUMBER_OF_SQL.format(x="(features ->> '$.age')")} END AS age
  FROM tracked_predictions)
SELECT id, age,
       CASE WHEN age > 0 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 40 THEN '31-40'
            WHEN age > 40 AND age <= 50 THEN '41-50' WHEN age > 50 AND age <= 100 THEN '50+' END AS fairness_band,
       CASE WHEN age > 0 AND age <= 25 THEN '18-25' WHEN age > 25 AND age <= 35 THEN '26-35'
            WHEN age > 35 AND age <= 45 THEN '36-45' WHEN age > 45 AND age <= 55 THEN '46-55'
            WHEN age > 55 AND age <= 100 THEN '55+' END AS dashboard_band
FROM a
"""

SCOPE_PERIOD_SQL = f"""
SELECT id, client_id, model_name, ts, 'recent' AS period FROM tracked_predictions
 WHERE ts >= {AS_OF_SQL} - INTERVAL 7 DAY
UNION ALL
SELECT id, client_id, model_name, ts, 'reference' FROM tracked_predictions
 WHERE ts >= {AS_OF_SQL} - INTERVAL 37 DAY AND ts < {AS_OF_SQL} - INTERVAL 7 DAY
UNION ALL
SELECT id, client_id, model_name, ts, 'performance' FROM tracked_predictions
 WHERE ts >= {AS_OF_SQL} - INTERVAL 30 DAY AND ts <= {AS_OF_SQL}
"""

LAST_N_SQL = """
SELECT client_id, model_name, id, ts,
       CAST(row_number() OVER (PARTITION BY client_id, model_name ORDER BY ts DESC, id DESC) AS INTEGER) AS rank
FROM tracked_predictions QUALIFY rank <= 50
"""

METER_USAGE_SQL = """
SELECT id, client_id, ts, row_number() OVER (PARTITION BY client_id ORDER BY ts, id) AS usage_after
FROM tracked_predictions
"""

ADMIT_REQUESTS_SQL = """
WITH c AS (SELECT id, client_id, row_number() OVER (PARTITION BY client_id ORDER BY ts, id) AS k FROM tracked_predictions),
j AS (SELECT c.*, t.client_id IS NOT NULL AS known, t.is_active, coalesce(t.usage_limit, 1000) AS lim
      FROM c LEFT JOIN tenants t USING (client_id))
SELECT id, client_id,
       CASE WHEN known AND coalesce(is_active, false) THEN greatest(least(k - 1, lim), 0) ELSE 0 END AS prior_usage,
       CASE WHEN NOT known THEN 'unknown_tenant' WHEN NOT coalesce(is_active, false) THEN 'inactive'
            WHEN k - 1 >= lim THEN 'over_limit' ELSE 'accepted' END AS decision
FROM j
"""

TENANT_SUMMARY_SQL = f"""
WITH a AS (
  SELECT client_id, count(*) AS total, count(*) FILTER (WHERE ts >= {AS_OF_SQL} - INTERVAL 7 DAY) AS last_7d,
         list_sort(list(DISTINCT model_name) FILTER (WHERE model_name IS NOT NULL)) AS models
  FROM tracked_predictions GROUP BY client_id)
SELECT t.client_id, coalesce(a.total, 0) AS total, coalesce(a.last_7d, 0) AS last_7d,
       coalesce(a.models, []) AS models, CAST(len(coalesce(a.models, [])) AS INTEGER) AS n_models,
       round(100.0::DOUBLE * coalesce(a.total, 0) / coalesce(t.usage_limit, 1000), 1) AS usage_percent
FROM tenants t LEFT JOIN a USING (client_id)
"""

USAGE_REPORT_SQL = """
WITH u AS (SELECT client_id, count(*) AS used FROM tracked_predictions GROUP BY 1),
j AS (
  SELECT t.client_id, t.plan, coalesce(u.used, 0) AS used,
         CAST(coalesce(t.usage_limit, CASE t.plan WHEN 'free' THEN 1000 WHEN 'pro' THEN 50000
                                                   WHEN 'enterprise' THEN 100000 ELSE 1000 END) AS INTEGER) AS lim
  FROM tenants t LEFT JOIN u USING (client_id))
SELECT client_id, plan, used, lim AS "limit", greatest(0, lim - used) AS remaining,
       round(100.0::DOUBLE * used / lim, 2) AS percent
FROM j
"""

# Labelled log: the first report per (client_id, prediction_id) attached to the
# smallest matching log id.
LABELLED_CTE = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_id, prediction_id
                               ORDER BY outcome_timestamp, actual_outcome, outcome_recorded_by NULLS LAST) AS rn
  FROM outcome_reports),
firsts AS (SELECT client_id, prediction_id, min(id) AS id FROM tracked_predictions WHERE prediction_id IS NOT NULL GROUP BY 1, 2),
att AS (SELECT f.id, r.actual_outcome, r.outcome_timestamp, r.outcome_recorded_by
        FROM ranked r JOIN firsts f USING (client_id, prediction_id) WHERE r.rn = 1),
labelled AS (
  SELECT t.id, t.client_id, t.model_name, t.prediction_id, t.ts, t.confidence,
         {CLASS_OF_SQL.format(x='t.prediction')} AS predicted_class,
         {CLASS_OF_SQL.format(x='a.actual_outcome')} AS actual_class,
         a.outcome_timestamp IS NOT NULL AS has_outcome, a.outcome_timestamp, a.outcome_recorded_by,
         t.features
  FROM tracked_predictions t LEFT JOIN att a USING (id))
"""

ATTACH_OUTCOMES_SQL = (
    "WITH "
    + LABELLED_CTE
    + """
SELECT id, client_id, model_name, prediction_id, ts, confidence, predicted_class, actual_class, has_outcome,
       outcome_timestamp, outcome_recorded_by
FROM labelled
"""
)

OUTCOME_COVERAGE_SQL = (
    "WITH "
    + LABELLED_CTE
    + """
SELECT client_id, model_name, count(*) AS predictions, count(*) FILTER (WHERE has_outcome) AS with_outcome,
       round(100.0::DOUBLE * count(*) FILTER (WHERE has_outcome) / count(*), 2) AS percent
FROM labelled GROUP BY client_id, model_name
"""
)

LATEST_PER_KEY_SQL = """
WITH m AS (SELECT DISTINCT client_id, model_name FROM tracked_predictions WHERE model_name IS NOT NULL),
s AS (SELECT client_id, model_name, id, accuracy FROM perf_snapshots
      QUALIFY row_number() OVER (PARTITION BY client_id, model_name ORDER BY calculated_at DESC, id DESC) = 1),
a AS (SELECT client_id, model_name, id, status FROM fairness_audits
      QUALIFY row_number() OVER (PARTITION BY client_id, model_name ORDER BY timestamp DESC, id DESC) = 1),
d AS (SELECT client_id, model_name, severity FROM drift_alerts
      QUALIFY row_number() OVER (PARTITION BY client_id, model_name ORDER BY timestamp DESC, id DESC) = 1)
SELECT m.client_id, m.model_name, s.id AS latest_snapshot_id, s.accuracy AS latest_accuracy,
       a.id AS latest_audit_id, a.status AS latest_audit_status, coalesce(d.severity, 'OK') AS drift_status
FROM m LEFT JOIN s USING (client_id, model_name) LEFT JOIN a USING (client_id, model_name)
       LEFT JOIN d USING (client_id, model_name)
"""

RECENT_HISTORY_SQL = """
SELECT 'audit' AS kind, id, client_id, model_name, timestamp AS at,
       CAST(row_number() OVER (PARTITION BY client_id ORDER BY timestamp DESC, id DESC) AS INTEGER) AS rank
FROM fairness_audits QUALIFY rank <= 10
UNION ALL
SELECT 'drift', id, client_id, model_name, timestamp,
       CAST(row_number() OVER (PARTITION BY client_id ORDER BY timestamp DESC, id DESC) AS INTEGER) AS rank
FROM drift_alerts QUALIFY rank <= 10
UNION ALL
SELECT 'snapshot', id, client_id, model_name, calculated_at,
       CAST(row_number() OVER (PARTITION BY client_id, model_name ORDER BY calculated_at DESC, id DESC) AS INTEGER) AS rank
FROM perf_snapshots QUALIFY rank <= 10
"""

CONFIDENCE_TREND_BY_MODEL_SQL = """
WITH r AS (SELECT client_id, model_name, id, ts, confidence FROM tracked_predictions
           WHERE model_name IS NOT NULL AND confidence IS NOT NULL),
o AS (SELECT client_id, model_name, avg(confidence) AS overall_mean FROM r GROUP BY 1, 2),
n AS (SELECT client_id, model_name, avg(confidence) AS recent_mean FROM (
        SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY client_id, model_name ORDER BY ts DESC, id DESC) <= 50)
      GROUP BY 1, 2)
SELECT client_id, model_name, recent_mean, overall_mean,
       CASE WHEN recent_mean < overall_mean - 0.05::DOUBLE THEN 'DECREASING'
            WHEN recent_mean > overall_mean + 0.05::DOUBLE THEN 'INCREASING' ELSE 'STABLE' END AS trend
FROM n JOIN o USING (client_id, model_name)
"""

FEATURE_PROFILE_BY_MODEL_SQL = f"""
WITH newest AS (
  SELECT id, client_id, model_name, features FROM tracked_predictions WHERE model_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY client_id, model_name ORDER BY ts DESC, id DESC) <= 100),
sizes AS (SELECT client_id, model_name, count(*) AS rows FROM newest GROUP BY 1, 2 HAVING count(*) >= 5),
k AS (SELECT id, client_id, model_name, features, unnest(json_keys(features)) AS feature
      FROM newest WHERE {IS_OBJECT_SQL.format(x='features')}),
v AS (SELECT client_id, model_name, feature,
             {NUMBER_OF_SQL.format(x='json_extract_string(features, \'$."\' || feature || \'"\')')} AS v FROM k),
st AS (SELECT client_id, model_name, feature, count(v) AS present, avg(v) AS mean, stddev_samp(v) AS std
       FROM v GROUP BY 1, 2, 3 HAVING count(v) > 0)
SELECT st.client_id, st.model_name, st.feature, s.rows, s.rows - st.present AS missing,
       round((s.rows - st.present) / s.rows::DOUBLE, 4) AS missing_share, round(st.mean, 2) AS mean, round(st.std, 2) AS std
FROM st JOIN sizes s USING (client_id, model_name)
"""

APPEND_CAPPED_LOG_SQL = """
SELECT id, client_id, timestamp, model_name, feature, drift_score, severity FROM drift_alerts
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY timestamp DESC, id DESC) <= 50
"""

RETENTION_CLEANUP_SQL = f"""
SELECT client_id, count(*) FILTER (WHERE ts < {AS_OF_SQL} - INTERVAL 90 DAY) AS deleted,
       count(*) FILTER (WHERE ts >= {AS_OF_SQL} - INTERVAL 90 DAY) AS kept
FROM tracked_predictions GROUP BY client_id
"""

OUTCOME_REJECTIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_id, prediction_id
                               ORDER BY outcome_timestamp, actual_outcome, outcome_recorded_by NULLS LAST) AS rn
  FROM outcome_reports),
pairs AS (SELECT DISTINCT client_id, prediction_id FROM tracked_predictions WHERE prediction_id IS NOT NULL),
r AS (SELECT ranked.client_id, ranked.rn, p.client_id IS NOT NULL AS matched
      FROM ranked LEFT JOIN pairs p ON p.client_id = ranked.client_id AND p.prediction_id = ranked.prediction_id)
SELECT client_id, count(*) FILTER (WHERE matched AND rn > 1) AS duplicates, count(*) FILTER (WHERE NOT matched) AS not_found
FROM r GROUP BY client_id HAVING count(*) FILTER (WHERE (matched AND rn > 1) OR NOT matched) > 0
"""

INGEST_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT client_id, id,
         CASE WHEN NOT {IS_OBJECT_SQL.format(x='features')} THEN 'features is not a JSON object'
              WHEN NOT {IS_OBJECT_SQL.format(x='prediction')} THEN 'prediction is not a JSON object' END AS reason
  FROM tracked_predictions)
SELECT client_id, reason, count(*) AS rows, min(id) AS first_id FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
"""

# Window chain per tenant as a recursive walk over its calls in (ts, id) order.
RATE_LIMIT_FLAGS_SQL = """
WITH RECURSIVE c AS (
  SELECT id, client_id, ts, row_number() OVER (PARTITION BY client_id ORDER BY ts, id) AS rn FROM tracked_predictions),
r AS (
  SELECT id, client_id, ts, rn, ts AS ws, 1 AS cnt FROM c WHERE rn = 1
  UNION ALL
  SELECT c.id, c.client_id, c.ts, c.rn,
         CASE WHEN c.ts >= r.ws + INTERVAL 60 SECOND THEN c.ts ELSE r.ws END,
         CASE WHEN c.ts >= r.ws + INTERVAL 60 SECOND THEN 1 ELSE r.cnt + 1 END
  FROM r JOIN c ON c.client_id = r.client_id AND c.rn = r.rn + 1)
SELECT id, client_id, ts, ws AS window_start, cnt <= 100 AS allowed FROM r
"""

_MAP_OF = """
{name}_keys AS (SELECT id, {col}, unnest(json_keys({col})) AS k FROM t WHERE {IS_OBJ}),
{name}_map AS (SELECT id, map_from_entries(list({{'k': k, 'v': {VALUE}}})) AS m
               FROM {name}_keys GROUP BY id)
"""

INGEST_PREDICTIONS_SQL = (
    "WITH t AS (SELECT * FROM tracked_predictions WHERE "
    + IS_OBJECT_SQL.format(x="features")
    + " AND "
    + IS_OBJECT_SQL.format(x="prediction")
    + "),"
    + _MAP_OF.format(name="f", col="features", IS_OBJ=IS_OBJECT_SQL.format(x="features"), VALUE=VALUE_AS_WRITTEN_SQL.format(x="features", k="k"))
    + ","
    + _MAP_OF.format(name="p", col="prediction", IS_OBJ=IS_OBJECT_SQL.format(x="prediction"), VALUE=VALUE_AS_WRITTEN_SQL.format(x="prediction", k="k"))
    + ","
    + _MAP_OF.format(name="md", col="metadata", IS_OBJ=IS_OBJECT_SQL.format(x="metadata"), VALUE=VALUE_AS_WRITTEN_SQL.format(x="metadata", k="k"))
    + f"""
SELECT t.id, t.client_id, coalesce(t.prediction_id, 'pred_auto_' || CAST(t.id AS VARCHAR)) AS prediction_id, t.model_name, t.ts,
       CAST(t.ts AS DATE) AS day,
       coalesce(f_map.m, CAST(MAP {{}} AS MAP(VARCHAR, VARCHAR))) AS features,
       coalesce(p_map.m, CAST(MAP {{}} AS MAP(VARCHAR, VARCHAR))) AS prediction,
       coalesce(t.confidence, {NUMBER_OF_SQL.format(x="(t.prediction ->> '$.probability')")}) AS confidence,
       coalesce(md_map.m, CAST(MAP {{}} AS MAP(VARCHAR, VARCHAR))) AS metadata,
       t.date_partition AS stored_day
FROM t LEFT JOIN f_map USING (id) LEFT JOIN p_map USING (id) LEFT JOIN md_map USING (id)
"""
)
