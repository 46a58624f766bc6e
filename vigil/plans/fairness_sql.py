"""Reference SQL (DuckDB) for the fairness jobs in :mod:`vigil.plans.fairness_jobs`."""

from vigil.plans.log_sql import AS_OF_SQL, IS_OBJECT_SQL, LABELLED_CTE, NUMBER_OF_SQL

_WINDOW_ROWS_CTE = f"""
w AS (SELECT * FROM tracked_predictions WHERE ts >= {AS_OF_SQL} - INTERVAL 7 DAY AND model_name IS NOT NULL),
attrs AS (SELECT * FROM (VALUES ('gender'), ('region'), ('age')) a(attribute)),
x AS (SELECT w.client_id, w.model_name, a.attribute, w.confidence,
             CASE WHEN {IS_OBJECT_SQL.format(x='w.features')} THEN json_extract_string(w.features, '$.' || a.attribute) END AS grp,
             CASE WHEN {IS_OBJECT_SQL.format(x='w.prediction')} THEN w.prediction ->> '$.class' END AS cls,
             CASE WHEN {IS_OBJECT_SQL.format(x='w.prediction')} THEN json_type(w.prediction -> '$.class') END AS cls_type
      FROM w CROSS JOIN attrs a),
n AS (SELECT client_id, model_name, attribute, count(*) AS n_rows FROM x GROUP BY 1, 2, 3)
"""

FAIRNESS_AUDIT_RUN_SQL = (
    "WITH "
    + _WINDOW_ROWS_CTE
    + """,
g AS (SELECT client_id, model_name, attribute, grp, count(*) AS sample_size,
             round(count(*) FILTER (WHERE lower(cls) NOT IN ('denied', 'no', 'rejected', 'negative', 'low risk')) / count(*)::DOUBLE, 4) AS rate,
             round(avg(confidence), 4) AS avg_conf
      FROM x WHERE grp IS NOT NULL AND cls IS NOT NULL AND cls_type = 'VARCHAR' GROUP BY 1, 2, 3, 4),
k AS (SELECT client_id, model_name, attribute,
             map_from_entries(list({'k': grp, 'v': {'sample_size': sample_size, 'positive_rate': rate, 'avg_confidence': avg_conf}})) AS groups,
             count(*) FILTER (WHERE rate > 0) AS npos, min(rate) FILTER (WHERE rate > 0) AS mn,
             max(rate) FILTER (WHERE rate > 0) AS mx, count(*) FILTER (WHERE rate = 0) AS nzero
      FROM g GROUP BY 1, 2, 3),
r AS (SELECT n.*, k.groups, k.nzero, CASE WHEN k.npos < 2 THEN 1.0 ELSE round(k.mn / k.mx, 4) END AS di
      FROM n LEFT JOIN k USING (client_id, model_name, attribute))
SELECT client_id, model_name, attribute, n_rows,
       CASE WHEN n_rows >= 10 THEN groups END AS groups,
       CASE WHEN n_rows >= 10 AND groups IS NOT NULL THEN di END AS disparate_impact,
       CASE WHEN n_rows >= 10 AND groups IS NOT NULL THEN CAST(nzero AS INTEGER) END AS zero_rate_groups,
       CASE WHEN n_rows < 10 THEN 'INSUFFICIENT_DATA' WHEN groups IS NULL THEN 'NO_DATA'
            WHEN di >= 0.8::DOUBLE THEN 'FAIR' ELSE 'BIAS_DETECTED' END AS status
FROM r
"""
)

FAIRNESS_TASK_RUN_SQL = (
    "WITH "
    + _WINDOW_ROWS_CTE
    + """,
g AS (SELECT client_id, model_name, attribute, grp, count(*) AS sample_size,
             count(*) FILTER (WHERE cls = 'approved') / count(*)::DOUBLE AS rate, avg(confidence) AS avg_conf
      FROM x WHERE grp IS NOT NULL GROUP BY 1, 2, 3, 4),
k AS (SELECT client_id, model_name, attribute,
             map_from_entries(list({'k': grp, 'v': {'sample_size': sample_size, 'positive_rate': rate, 'avg_confidence': avg_conf}})) AS groups,
             CASE WHEN max(rate) = 0 THEN 0.0 ELSE min(rate) / max(rate) END AS di
      FROM g GROUP BY 1, 2, 3)
SELECT n.client_id, n.model_name, n.attribute, n.n_rows,
       CASE WHEN n.n_rows >= 10 THEN k.groups END AS groups,
       CASE WHEN n.n_rows >= 10 AND k.groups IS NOT NULL THEN k.di END AS disparate_impact,
       CASE WHEN n.n_rows < 10 THEN 'INSUFFICIENT_DATA' WHEN k.groups IS NULL THEN 'NO_DATA'
            WHEN k.di >= 0.8::DOUBLE AND k.di <= 1.25::DOUBLE THEN 'FAIR' ELSE 'BIAS_DETECTED' END AS status
FROM n LEFT JOIN k USING (client_id, model_name, attribute)
"""
)

GROUPS_CTE = (
    LABELLED_CTE
    + f""",
usable AS (SELECT * FROM labelled
           WHERE model_name IS NOT NULL AND predicted_class IS NOT NULL AND actual_class IS NOT NULL),
ux AS (
  SELECT client_id, model_name, predicted_class IN ('approved', 'advance', 'fast_track') AS pp,
         actual_class IN ('approved', 'advance', 'fast_track') AS ap,
         CASE WHEN {IS_OBJECT_SQL.format(x='features')} THEN features ->> '$.gender' END AS gender,
         CASE WHEN {IS_OBJECT_SQL.format(x='features')} THEN features ->> '$.region' END AS region,
         CASE WHEN {IS_OBJECT_SQL.format(x='features')} THEN {NUMBER_OF_SQL.format(x="(features ->> '$.age')")} END AS age
  FROM usable),
ul AS (
  SELECT client_id, model_name, pp, ap, 'gender' AS attribute, gender AS grp FROM ux
  UNION ALL SELECT client_id, model_name, pp, ap, 'region', region FROM ux
  UNION ALL SELECT client_id, model_name, pp, ap, 'age_band',
                   CASE WHEN age > 0 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 40 THEN '31-40'
                        WHEN age > 40 AND age <= 50 THEN '41-50' WHEN age > 50 AND age <= 100 THEN '50+' END FROM ux),
gc AS (
  SELECT client_id, model_name, attribute, grp AS "group", count(*) AS size,
         count(*) FILTER (WHERE pp) AS predicted_positive, count(*) FILTER (WHERE ap) AS actual_positive,
         count(*) FILTER (WHERE pp AND ap) AS tp, count(*) FILTER (WHERE pp AND NOT ap) AS fp,
         count(*) FILTER (WHERE NOT pp AND NOT ap) AS tn, count(*) FILTER (WHERE NOT pp AND ap) AS fn
  FROM ul WHERE grp IS NOT NULL GROUP BY 1, 2, 3, 4),
gm AS (
  SELECT *, round(predicted_positive / size::DOUBLE, 4) AS selection_rate,
         round(CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END, 4) AS tpr,
         round(CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn)::DOUBLE END, 4) AS fpr,
         round(CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END, 4) AS precision
  FROM gc),
ref AS (
  SELECT client_id, model_name, attribute, "group" AS reference_group, selection_rate AS ref_sel, tpr AS ref_tpr, fpr AS ref_fpr,
         count(*) OVER (PARTITION BY client_id, model_name, attribute) AS n_groups
  FROM gm QUALIFY row_number() OVER (PARTITION BY client_id, model_name, attribute ORDER BY size DESC, "group") = 1),
disp AS (
  SELECT g.client_id, g.model_name, g.attribute, g."group", r.reference_group,
         CASE WHEN r.ref_sel = 0 THEN 0.0 ELSE g.selection_rate / r.ref_sel END AS ratio,
         abs(g.tpr - r.ref_tpr) AS tpr_gap, abs(g.fpr - r.ref_fpr) AS fpr_gap, g.selection_rate - r.ref_sel AS sel_gap
  FROM gm g JOIN ref r USING (client_id, model_name, attribute)
  WHERE r.n_groups >= 2 AND g."group" <> r.reference_group),
dr AS (
  SELECT client_id, model_name, attribute, "group", reference_group, round(ratio, 4) AS impact_ratio,
         ratio >= 0.8::DOUBLE AND ratio <= 1.25::DOUBLE AS passes_80_rule, round(tpr_gap, 4) AS tpr_gap,
         round((tpr_gap + fpr_gap) / 2, 4) AS odds_gap, round(sel_gap, 4) AS selection_gap
  FROM disp),
assess AS (
  SELECT gk.client_id, gk.model_name, gk.attribute, nr.n_rows,
         gk.n_groups, d.all_pass, d.max_tpr_gap, d.max_odds_gap
  FROM (SELECT client_id, model_name, attribute, count(*) AS n_groups FROM gm GROUP BY 1, 2, 3) gk
  JOIN (SELECT client_id, model_name, count(*) AS n_rows FROM usable GROUP BY 1, 2) nr USING (client_id, model_name)
  LEFT JOIN (SELECT client_id, model_name, attribute, bool_and(passes_80_rule) AS all_pass, max(tpr_gap) AS max_tpr_gap,
                    max(odds_gap) AS max_odds_gap FROM dr GROUP BY 1, 2, 3) d USING (client_id, model_name, attribute)),
verdict AS (
  SELECT client_id, model_name, attribute, n_rows,
         n_rows >= 10 AND n_groups >= 2 AS ok, all_pass, max_tpr_gap, max_odds_gap,
         (CASE WHEN NOT all_pass THEN 1 ELSE 0 END) + (CASE WHEN max_tpr_gap > 0.1::DOUBLE THEN 1 ELSE 0 END)
           + (CASE WHEN max_odds_gap > 0.1::DOUBLE THEN 1 ELSE 0 END) AS issues
  FROM assess),
fa AS (
  SELECT client_id, model_name, attribute, n_rows,
         CASE WHEN ok THEN all_pass END AS passes_80_rule, CASE WHEN ok THEN max_tpr_gap END AS max_tpr_gap,
         CASE WHEN ok THEN max_odds_gap END AS max_odds_gap, CASE WHEN ok THEN CAST(issues AS INTEGER) END AS n_issues,
         CASE WHEN NOT ok THEN 'INSUFFICIENT_DATA' WHEN issues = 0 THEN 'FAIR' WHEN issues = 1 THEN 'MODERATE_BIAS'
              ELSE 'SIGNIFICANT_BIAS' END AS status
  FROM verdict)
"""
)

GROUP_FAIRNESS_SQL = (
    "WITH "
    + GROUPS_CTE
    + """
SELECT client_id, model_name, attribute, "group", size, predicted_positive, actual_positive, tp, fp, tn, fn,
       selection_rate, tpr, fpr, precision
FROM gm
"""
)

GROUP_DISPARITIES_SQL = "WITH " + GROUPS_CTE + " SELECT * FROM dr"

FAIRNESS_ASSESSMENT_SQL = "WITH " + GROUPS_CTE + " SELECT * FROM fa"

MITIGATION_STRATEGIES_SQL = (
    "WITH "
    + GROUPS_CTE
    + """,
s AS (
  SELECT client_id, model_name, attribute, 1 AS o, 'Monitoring' AS strategy, 'LOW' AS priority FROM fa WHERE status = 'FAIR'
  UNION ALL SELECT client_id, model_name, attribute, 2, 'Rebalancing', 'HIGH' FROM fa
            WHERE status <> 'INSUFFICIENT_DATA' AND passes_80_rule = false
  UNION ALL SELECT client_id, model_name, attribute, 3, 'Calibration', 'HIGH' FROM fa
            WHERE status <> 'INSUFFICIENT_DATA' AND max_tpr_gap > 0.1::DOUBLE
  UNION ALL SELECT client_id, model_name, attribute, 4, 'Fairness Constraints', 'MEDIUM' FROM fa
            WHERE status <> 'INSUFFICIENT_DATA' AND max_odds_gap > 0.1::DOUBLE
  UNION ALL SELECT client_id, model_name, attribute, 5, 'Model Redesign', 'CRITICAL' FROM fa WHERE status = 'SIGNIFICANT_BIAS')
SELECT client_id, model_name, attribute,
       CAST(row_number() OVER (PARTITION BY client_id, model_name, attribute ORDER BY o) AS INTEGER) AS position,
       strategy, priority
FROM s
"""
)
