"""Reference SQL (DuckDB) for the performance jobs in :mod:`vigil.plans.performance_jobs`."""

from vigil.plans.log_sql import AS_OF_SQL, LABELLED_CTE

# Usable labelled rows with a model name, their per-(key, actual, predicted) counts
# and the classes of each key.
USABLE_CTE = (
    LABELLED_CTE
    + """,
usable AS (SELECT * FROM labelled
           WHERE model_name IS NOT NULL AND predicted_class IS NOT NULL AND actual_class IS NOT NULL),
counts AS (SELECT client_id, model_name, actual_class AS actual, predicted_class AS predicted, count(*) AS n
           FROM usable GROUP BY 1, 2, 3, 4),
classes AS (SELECT client_id, model_name, actual AS class FROM counts
            UNION SELECT client_id, model_name, predicted FROM counts),
keyinfo AS (SELECT client_id, model_name, count(*) AS n_classes, max(class) AS pos FROM classes GROUP BY 1, 2)
"""
)

CONFUSION_MATRIX_SQL = (
    "WITH "
    + USABLE_CTE
    + """
SELECT a.client_id, a.model_name, a.class AS actual, p.class AS predicted, coalesce(c.n, 0) AS n
FROM classes a JOIN classes p ON a.client_id = p.client_id AND a.model_name = p.model_name
LEFT JOIN counts c ON c.client_id = a.client_id AND c.model_name = a.model_name AND c.actual = a.class AND c.predicted = p.class
"""
)

_BINARY_SELECT = """
  count(*) FILTER (WHERE predicted_class = pos AND actual_class = pos) AS tp,
  count(*) FILTER (WHERE predicted_class <> pos AND actual_class <> pos) AS tn,
  count(*) FILTER (WHERE predicted_class = pos AND actual_class <> pos) AS fp,
  count(*) FILTER (WHERE predicted_class <> pos AND actual_class = pos) AS fn
"""

_RATIOS = """
  round(CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn)::DOUBLE END, 4) AS accuracy,
  round(CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END, 4) AS precision,
  round(CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END, 4) AS recall,
  round(CASE WHEN (CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END)
                 + (CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END) = 0 THEN 0.0
             ELSE 2 * (CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END)
                    * (CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END)
                  / ((CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END)
                    + (CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END)) END, 4) AS f1_score
"""

BINARY_METRICS_SQL = (
    "WITH "
    + USABLE_CTE
    + f""",
cells AS (SELECT u.client_id, u.model_name, k.pos AS positive_class, {_BINARY_SELECT}
          FROM usable u JOIN keyinfo k USING (client_id, model_name) WHERE k.n_classes = 2 GROUP BY 1, 2, 3)
SELECT client_id, model_name, positive_class, tp, tn, fp, fn, {_RATIOS},
       round(CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp)::DOUBLE END, 4) AS specificity
FROM cells
"""
)

_PER_CLASS_CTE = """,
per_class AS (
  SELECT c.client_id, c.model_name, c.class,
         coalesce((SELECT sum(n) FROM counts x WHERE x.client_id = c.client_id AND x.model_name = c.model_name AND x.actual = c.class), 0) AS support,
         coalesce((SELECT sum(n) FROM counts x WHERE x.client_id = c.client_id AND x.model_name = c.model_name AND x.predicted = c.class), 0) AS predicted,
         coalesce((SELECT sum(n) FROM counts x WHERE x.client_id = c.client_id AND x.model_name = c.model_name AND x.predicted = c.class AND x.actual = c.class), 0) AS correct
  FROM classes c),
pr AS (SELECT *, round(CASE WHEN predicted = 0 THEN 0.0 ELSE correct / predicted::DOUBLE END, 4) AS precision,
              round(CASE WHEN support = 0 THEN 0.0 ELSE correct / support::DOUBLE END, 4) AS recall FROM per_class),
acc AS (SELECT client_id, model_name,
               round(coalesce(sum(n) FILTER (WHERE actual = predicted), 0) / sum(n)::DOUBLE, 4) AS accuracy FROM counts GROUP BY 1, 2),
mc AS (SELECT pr.client_id, pr.model_name, pr.class, CAST(support AS BIGINT) AS support, CAST(predicted AS BIGINT) AS predicted,
              precision, recall,
              round(CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END, 4) AS f1_score,
              acc.accuracy
       FROM pr JOIN acc USING (client_id, model_name))
"""

MULTICLASS_METRICS_SQL = "WITH " + USABLE_CTE + _PER_CLASS_CTE + " SELECT * FROM mc"

DAILY_PERFORMANCE_SQL = (
    "WITH "
    + USABLE_CTE
    + f""",
keys AS (SELECT k.client_id, k.model_name, k.pos FROM keyinfo k
         JOIN (SELECT client_id, model_name, count(*) AS n FROM usable GROUP BY 1, 2) s USING (client_id, model_name)
         WHERE k.n_classes = 2 AND s.n >= 5),
cells AS (SELECT u.client_id, u.model_name, CAST(u.ts AS DATE) AS day, count(*) AS n, {_BINARY_SELECT},
                 avg(u.confidence) AS mc
          FROM usable u JOIN keys k USING (client_id, model_name) GROUP BY 1, 2, 3)
SELECT client_id, model_name, day, n, tp, tn, fp, fn, {_RATIOS}, round(mc, 4) AS mean_confidence FROM cells
"""
)

_CURRENT_CTE = f""",
vol AS (SELECT client_id, model_name, count(*) AS total,
               count(*) FILTER (WHERE ts > {AS_OF_SQL} - INTERVAL 24 HOUR) AS last_24h
        FROM labelled WHERE model_name IS NOT NULL GROUP BY 1, 2),
rec AS (SELECT client_id, model_name, count(*) AS n_recent,
               avg(CASE WHEN predicted_class = actual_class THEN 1.0 ELSE 0.0 END) AS accuracy,
               avg(confidence) AS mean_confidence
        FROM (SELECT * FROM usable
              QUALIFY row_number() OVER (PARTITION BY client_id, model_name ORDER BY ts DESC, id DESC) <= 100)
        GROUP BY 1, 2),
cur AS (SELECT v.client_id, v.model_name, v.total, v.last_24h, coalesce(r.n_recent, 0) AS n_recent, r.accuracy, r.mean_confidence
        FROM vol v LEFT JOIN rec r USING (client_id, model_name))
"""

CURRENT_PERFORMANCE_SQL = "WITH " + USABLE_CTE + _CURRENT_CTE + " SELECT * FROM cur"

BASELINE_DEGRADATION_SQL = (
    "WITH "
    + USABLE_CTE
    + _CURRENT_CTE
    + """
SELECT client_id, model_name, accuracy, round(0.77::DOUBLE - accuracy, 4) AS drop,
       accuracy < 0.77::DOUBLE - 0.05::DOUBLE AS degraded,
       CASE WHEN accuracy < 0.77::DOUBLE - 0.10::DOUBLE THEN 'CRITICAL'
            WHEN accuracy < 0.77::DOUBLE - 0.05::DOUBLE THEN 'HIGH' ELSE 'OK' END AS severity,
       accuracy < 0.77::DOUBLE - 0.05::DOUBLE AS alert
FROM cur WHERE n_recent > 0
"""
)

PREVIOUS_SNAPSHOT_SQL = """
SELECT id, client_id, model_name,
       lag(id) OVER w AS previous_id, lag(accuracy) OVER w AS previous_accuracy,
       accuracy - lag(accuracy) OVER w AS accuracy_change
FROM perf_snapshots
WINDOW w AS (PARTITION BY client_id, model_name ORDER BY calculated_at, id)
"""

THRESHOLD_ALERTS_SQL = """
WITH p AS (
  SELECT *, lag(accuracy) OVER w AS p_acc, lag(precision_score) OVER w AS p_pre,
         lag(recall_score) OVER w AS p_rec, lag(f1_score) OVER w AS p_f1
  FROM perf_snapshots WINDOW w AS (PARTITION BY client_id, model_name ORDER BY calculated_at, id)),
m AS (
  SELECT id, client_id, model_name, 'accuracy' AS metric_name, accuracy AS v, 0.80::DOUBLE AS th, p_acc AS prev FROM p
  UNION ALL SELECT id, client_id, model_name, 'precision', precision_score, 0.75::DOUBLE, p_pre FROM p
  UNION ALL SELECT id, client_id, model_name, 'recall', recall_score, 0.75::DOUBLE, p_rec FROM p
  UNION ALL SELECT id, client_id, model_name, 'f1_score', f1_score, 0.75::DOUBLE, p_f1 FROM p)
SELECT id AS snapshot_id, client_id, model_name, metric_name, metric_name || '_drop' AS alert_type,
       v AS current_value, th AS threshold_value,
       CASE WHEN th - v > 0.15::DOUBLE THEN 'critical' WHEN th - v > 0.10::DOUBLE THEN 'high'
            WHEN th - v > 0.05::DOUBLE THEN 'medium' ELSE 'low' END AS severity,
       prev AS previous_value
FROM m WHERE v IS NOT NULL AND v < th
"""

PERFORMANCE_SNAPSHOT_RUN_SQL = (
    "WITH "
    + LABELLED_CTE.replace(
        "FROM tracked_predictions t LEFT JOIN att a USING (id))",
        f"FROM tracked_predictions t LEFT JOIN att a USING (id) WHERE t.ts >= {AS_OF_SQL} - INTERVAL 30 DAY AND t.ts <= {AS_OF_SQL})",
    )
    + """,
usable AS (SELECT * FROM labelled
           WHERE model_name IS NOT NULL AND predicted_class IS NOT NULL AND actual_class IS NOT NULL),
counts AS (SELECT client_id, model_name, actual_class AS actual, predicted_class AS predicted, count(*) AS n
           FROM usable GROUP BY 1, 2, 3, 4),
classes AS (SELECT client_id, model_name, actual AS class FROM counts
            UNION SELECT client_id, model_name, predicted FROM counts),
keyinfo AS (SELECT client_id, model_name, count(*) AS n_classes, max(class) AS pos FROM classes GROUP BY 1, 2)"""
    + _PER_CLASS_CTE
    + f""",
bin AS (SELECT u.client_id, u.model_name, {_BINARY_SELECT}
        FROM usable u JOIN keyinfo k USING (client_id, model_name) WHERE k.n_classes = 2 GROUP BY 1, 2),
binr AS (SELECT client_id, model_name, {_RATIOS} FROM bin),
macro AS (SELECT client_id, model_name, round(first(accuracy), 4) AS accuracy, round(avg(precision), 4) AS precision,
                 round(avg(recall), 4) AS recall, round(avg(f1_score), 4) AS f1_score FROM mc GROUP BY 1, 2),
vol AS (SELECT client_id, model_name, count(*) AS total_predictions, count(*) FILTER (WHERE has_outcome) AS with_outcomes
        FROM labelled WHERE model_name IS NOT NULL GROUP BY 1, 2)
SELECT v.client_id, v.model_name, v.total_predictions, v.with_outcomes, CAST(k.n_classes AS INTEGER) AS n_classes,
       CASE WHEN k.n_classes = 2 THEN b.accuracy ELSE m.accuracy END AS accuracy,
       CASE WHEN k.n_classes = 2 THEN b.precision ELSE m.precision END AS precision_score,
       CASE WHEN k.n_classes = 2 THEN b.recall ELSE m.recall END AS recall_score,
       CASE WHEN k.n_classes = 2 THEN b.f1_score ELSE m.f1_score END AS f1_score,
       CASE WHEN k.n_classes IS NULL THEN 'error' ELSE 'ok' END AS status
FROM vol v LEFT JOIN keyinfo k USING (client_id, model_name) LEFT JOIN binr b USING (client_id, model_name)
     LEFT JOIN macro m USING (client_id, model_name)
"""
)

CALIBRATION_REPORT_SQL = (
    "WITH "
    + USABLE_CTE
    + f""",
bins AS (
  SELECT client_id, model_name, 1 + {" + ".join(f"(l.confidence >= 0.{k}::DOUBLE)::INT" for k in range(1, 10))} AS bin,
         count(*) AS n, avg(l.confidence) AS mean_confidence, avg(CASE WHEN predicted_class = actual_class THEN 1.0 ELSE 0.0 END) AS accuracy,
         abs((count(*) FILTER (predicted_class = actual_class))::DECIMAL(38, 15) - sum(l.confidence::DECIMAL(16, 15))) AS gap
  FROM usable u JOIN (SELECT id, confidence FROM tracked_predictions) l USING (id)
  WHERE l.confidence >= 0 AND l.confidence <= 1 GROUP BY 1, 2, 3)
SELECT * EXCLUDE (gap), sum(gap) OVER (PARTITION BY client_id, model_name)::DOUBLE / sum(n) OVER (PARTITION BY client_id, model_name) AS calibration_error
FROM bins
"""
)
