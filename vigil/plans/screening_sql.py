"""Reference SQL (DuckDB, views named after the tables) for the scoring-log and
training-record jobs in :mod:`vigil.plans.screening_jobs`. Tests compare the jobs
with these statements."""

RISK_LEVEL_SQL = """
SELECT id,
       CASE WHEN prediction = 1 AND confidence > 0.8::DOUBLE THEN 'HIGH'
            WHEN prediction = 1 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM scored_subjects
"""

SEARCH_LOG_SQL = """
SELECT id, patient_id, prediction_label, confidence
FROM scored_subjects
WHERE prediction_label = 'Positive' AND confidence >= 0.7::DOUBLE AND regexp_matches(patient_id, 'pt-0', 'i')
"""

LOG_OVERVIEW_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE prediction = 1) AS positives,
       count(*) FILTER (WHERE prediction = 0) AS negatives,
       avg(confidence) AS mean_confidence,
       (SELECT map_from_entries(list({'k': prediction_label, 'v': n}))
          FROM (SELECT prediction_label, count(*) AS n FROM scored_subjects GROUP BY 1)) AS label_counts
FROM scored_subjects
"""

PREDICTION_TIMELINE_SQL = """
SELECT CAST(CAST(timestamp AS TIMESTAMP) AS DATE) AS day, prediction_label, count(*) AS n
FROM scored_subjects GROUP BY 1, 2
"""

CONFIDENCE_HISTOGRAM_SQL = """
WITH bins AS (SELECT range::INTEGER AS bin FROM range(1, 21)),
c AS (SELECT confidence FROM scored_subjects
      WHERE confidence IS NOT NULL AND NOT isnan(confidence) AND confidence >= 0 AND confidence <= 1)
SELECT b.bin, (b.bin - 1) / 20.0::DOUBLE AS lower, b.bin / 20.0::DOUBLE AS upper,
       (SELECT count(*) FROM c
         WHERE c.confidence >= (b.bin - 1) / 20.0::DOUBLE
           AND (c.confidence < b.bin / 20.0::DOUBLE OR b.bin = 20)) AS n
FROM bins b
"""

RISK_BY_BAND_SQL = """
WITH b AS (
  SELECT CASE WHEN age > 0 AND age <= 25 THEN '18-25' WHEN age > 25 AND age <= 35 THEN '26-35'
              WHEN age > 35 AND age <= 45 THEN '36-45' WHEN age > 45 AND age <= 55 THEN '46-55'
              WHEN age > 55 AND age <= 100 THEN '55+' END AS band, prediction_label
  FROM scored_subjects)
SELECT band,
       count(*) FILTER (WHERE prediction_label = 'Positive') AS positive,
       count(*) FILTER (WHERE prediction_label = 'Negative') AS negative,
       count(*) AS total,
       round(100.0::DOUBLE * count(*) FILTER (WHERE prediction_label = 'Positive') / count(*), 1) AS positive_percent
FROM b WHERE band IS NOT NULL GROUP BY band
"""

_CORRELATION_CTE = """
v AS (
  SELECT row_number() OVER () AS rid,
         CASE WHEN isnan(pregnancies) THEN NULL ELSE pregnancies END AS pregnancies,
         CASE WHEN isnan(glucose) THEN NULL ELSE glucose END AS glucose,
         CASE WHEN isnan(blood_pressure) THEN NULL ELSE blood_pressure END AS blood_pressure,
         CASE WHEN isnan(skin_thickness) THEN NULL ELSE skin_thickness END AS skin_thickness,
         CASE WHEN isnan(insulin) THEN NULL ELSE insulin END AS insulin,
         CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi,
         CASE WHEN isnan(diabetes_pedigree) THEN NULL ELSE diabetes_pedigree END AS diabetes_pedigree,
         CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
         CAST(prediction AS DOUBLE) AS prediction
  FROM scored_subjects),
long AS (UNPIVOT v ON pregnancies, glucose, blood_pressure, skin_thickness, insulin, bmi, diabetes_pedigree, age, prediction
         INTO NAME var VALUE val),
corr_pairs AS (
  SELECT a.var AS x, b.var AS y, count(*) AS n,
         CASE WHEN count(*) < 2 OR var_pop(a.val) = 0 OR var_pop(b.val) = 0 THEN NULL
              WHEN a.var = b.var THEN 1.0::DOUBLE
              ELSE corr(a.val, b.val) END AS r
  FROM long a JOIN long b USING (rid) GROUP BY 1, 2)
"""

CORRELATION_MATRIX_SQL = "WITH " + _CORRELATION_CTE + " SELECT x, y, n, r FROM corr_pairs"

TOP_CORRELATED_SQL = (
    "WITH "
    + _CORRELATION_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY r DESC NULLS LAST,
         list_position(['pregnancies', 'glucose', 'blood_pressure', 'skin_thickness', 'insulin', 'bmi',
                        'diabetes_pedigree', 'age'], x)) AS INTEGER) AS rank, x AS feature, r
FROM corr_pairs
WHERE y = 'prediction' AND x <> 'prediction'
QUALIFY rank <= 3
"""
)

SYSTEM_HEALTH_RUN_SQL = """
WITH s AS (SELECT id, CAST(timestamp AS TIMESTAMP) AS t, confidence FROM scored_subjects),
a AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE t > TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 1 HOUR) AS last_hour,
         count(*) FILTER (WHERE t > TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 24 HOUR) AS last_24h,
         count(*) FILTER (WHERE t > TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY) AS last_7d,
         count(DISTINCT hour(t)) AS hours, min(t) AS first_t, max(t) AS last_t, avg(confidence) AS overall_confidence
  FROM s),
r AS (SELECT avg(confidence) AS recent_confidence FROM (SELECT confidence FROM s ORDER BY t DESC, id DESC LIMIT 50))
SELECT total, last_hour, last_24h, last_7d,
       total / hours::DOUBLE AS avg_per_hour,
       CASE WHEN last_t > first_t THEN total / ((epoch_us(last_t) - epoch_us(first_t)) / 3600000000.0::DOUBLE) ELSE 0.0 END AS rate_per_hour,
       CASE WHEN last_24h > 0 THEN 'HEALTHY' ELSE 'INACTIVE' END AS status,
       CAST(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(first_t)) / 86400000000.0::DOUBLE) AS BIGINT) AS uptime_days,
       recent_confidence, overall_confidence,
       CASE WHEN recent_confidence < overall_confidence - 0.05::DOUBLE THEN 'DECREASING'
            WHEN recent_confidence > overall_confidence + 0.05::DOUBLE THEN 'INCREASING' ELSE 'STABLE' END AS trend
FROM a, r
"""

_IMPUTED_CTE = """
med AS (
  SELECT median(pregnancies) FILTER (WHERE pregnancies IS NOT NULL AND NOT isnan(pregnancies)) AS pregnancies,
         median(glucose) FILTER (WHERE glucose IS NOT NULL AND NOT isnan(glucose) AND glucose <> 0) AS glucose,
         median(blood_pressure) FILTER (WHERE blood_pressure IS NOT NULL AND NOT isnan(blood_pressure) AND blood_pressure <> 0) AS blood_pressure,
         median(skin_thickness) FILTER (WHERE skin_thickness IS NOT NULL AND NOT isnan(skin_thickness) AND skin_thickness <> 0) AS skin_thickness,
         median(insulin) FILTER (WHERE insulin IS NOT NULL AND NOT isnan(insulin) AND insulin <> 0) AS insulin,
         median(bmi) FILTER (WHERE bmi IS NOT NULL AND NOT isnan(bmi) AND bmi <> 0) AS bmi,
         median(diabetes_pedigree) FILTER (WHERE diabetes_pedigree IS NOT NULL AND NOT isnan(diabetes_pedigree)) AS diabetes_pedigree,
         median(age) FILTER (WHERE age IS NOT NULL AND NOT isnan(age)) AS age
  FROM training_records),
imputed AS (
  SELECT t.record_id,
         CASE WHEN t.pregnancies IS NULL OR isnan(t.pregnancies) THEN m.pregnancies ELSE t.pregnancies END AS pregnancies,
         CASE WHEN t.glucose IS NULL OR isnan(t.glucose) OR t.glucose = 0 THEN m.glucose ELSE t.glucose END AS glucose,
         CASE WHEN t.blood_pressure IS NULL OR isnan(t.blood_pressure) OR t.blood_pressure = 0 THEN m.blood_pressure ELSE t.blood_pressure END AS blood_pressure,
         CASE WHEN t.skin_thickness IS NULL OR isnan(t.skin_thickness) OR t.skin_thickness = 0 THEN m.skin_thickness ELSE t.skin_thickness END AS skin_thickness,
         CASE WHEN t.insulin IS NULL OR isnan(t.insulin) OR t.insulin = 0 THEN m.insulin ELSE t.insulin END AS insulin,
         CASE WHEN t.bmi IS NULL OR isnan(t.bmi) OR t.bmi = 0 THEN m.bmi ELSE t.bmi END AS bmi,
         CASE WHEN t.diabetes_pedigree IS NULL OR isnan(t.diabetes_pedigree) THEN m.diabetes_pedigree ELSE t.diabetes_pedigree END AS diabetes_pedigree,
         CASE WHEN t.age IS NULL OR isnan(t.age) THEN m.age ELSE t.age END AS age,
         t.outcome
  FROM training_records t, med m)
"""

IMPUTE_MEDIAN_SQL = "WITH " + _IMPUTED_CTE + " SELECT * FROM imputed"

STANDARDIZE_SQL = (
    "WITH "
    + _IMPUTED_CTE
    + """,
st AS (SELECT avg(pregnancies) AS m1, stddev_pop(pregnancies) AS s1, avg(glucose) AS m2, stddev_pop(glucose) AS s2,
              avg(blood_pressure) AS m3, stddev_pop(blood_pressure) AS s3, avg(skin_thickness) AS m4, stddev_pop(skin_thickness) AS s4,
              avg(insulin) AS m5, stddev_pop(insulin) AS s5, avg(bmi) AS m6, stddev_pop(bmi) AS s6,
              avg(diabetes_pedigree) AS m7, stddev_pop(diabetes_pedigree) AS s7, avg(age) AS m8, stddev_pop(age) AS s8 FROM imputed)
SELECT record_id,
       CASE WHEN s1 > 0 THEN (pregnancies - m1) / s1 ELSE 0.0 END AS pregnancies,
       CASE WHEN s2 > 0 THEN (glucose - m2) / s2 ELSE 0.0 END AS glucose,
       CASE WHEN s3 > 0 THEN (blood_pressure - m3) / s3 ELSE 0.0 END AS blood_pressure,
       CASE WHEN s4 > 0 THEN (skin_thickness - m4) / s4 ELSE 0.0 END AS skin_thickness,
       CASE WHEN s5 > 0 THEN (insulin - m5) / s5 ELSE 0.0 END AS insulin,
       CASE WHEN s6 > 0 THEN (bmi - m6) / s6 ELSE 0.0 END AS bmi,
       CASE WHEN s7 > 0 THEN (diabetes_pedigree - m7) / s7 ELSE 0.0 END AS diabetes_pedigree,
       CASE WHEN s8 > 0 THEN (age - m8) / s8 ELSE 0.0 END AS age,
       outcome
FROM imputed, st
"""
)

LOAD_TRAINING_SET_SQL = """
SELECT * FROM training_records
WHERE outcome IN (0, 1)
  AND pregnancies >= 0 AND NOT isnan(pregnancies) AND glucose >= 0 AND NOT isnan(glucose)
  AND blood_pressure >= 0 AND NOT isnan(blood_pressure) AND skin_thickness >= 0 AND NOT isnan(skin_thickness)
  AND insulin >= 0 AND NOT isnan(insulin) AND bmi >= 0 AND NOT isnan(bmi)
  AND diabetes_pedigree >= 0 AND NOT isnan(diabetes_pedigree) AND age >= 0 AND NOT isnan(age)
"""

_QUALITY_SAMPLE_CTE = """
sample AS (SELECT * FROM scored_subjects ORDER BY CAST(timestamp AS TIMESTAMP) DESC, id DESC LIMIT 100),
n AS (SELECT count(*) AS rows FROM sample),
long AS (
  SELECT feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (UNPIVOT sample ON pregnancies, glucose, blood_pressure, skin_thickness, insulin, bmi, diabetes_pedigree, age
        INTO NAME feature VALUE value) u
  UNION ALL
  SELECT f.feature, NULL FROM sample,
         (VALUES ('pregnancies'), ('glucose'), ('blood_pressure'), ('skin_thickness'), ('insulin'), ('bmi'),
                 ('diabetes_pedigree'), ('age')) f(feature)
  WHERE (f.feature = 'pregnancies' AND sample.pregnancies IS NULL) OR (f.feature = 'glucose' AND sample.glucose IS NULL)
     OR (f.feature = 'blood_pressure' AND sample.blood_pressure IS NULL) OR (f.feature = 'skin_thickness' AND sample.skin_thickness IS NULL)
     OR (f.feature = 'insulin' AND sample.insulin IS NULL) OR (f.feature = 'bmi' AND sample.bmi IS NULL)
     OR (f.feature = 'diabetes_pedigree' AND sample.diabetes_pedigree IS NULL) OR (f.feature = 'age' AND sample.age IS NULL)),
stats AS (
  SELECT feature, count(*) FILTER (WHERE value IS NULL) AS missing, avg(value) AS mean, stddev_samp(value) AS std,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY feature),
ranges AS (SELECT * FROM (VALUES ('glucose', 40.0, 300.0), ('blood_pressure', 30.0, 200.0), ('bmi', 10.0, 70.0), ('age', 18.0, 100.0)) r(feature, lo, hi)),
counts AS (
  SELECT l.feature,
         count(*) FILTER (WHERE l.value < s.q1 - 1.5 * (s.q3 - s.q1) OR l.value > s.q3 + 1.5 * (s.q3 - s.q1)) AS outliers,
         count(*) FILTER (WHERE l.value < r.lo OR l.value > r.hi) AS range_violations
  FROM long l JOIN stats s USING (feature) LEFT JOIN ranges r USING (feature) GROUP BY l.feature),
prof AS (
  SELECT s.feature, s.missing, round(s.missing / n.rows::DOUBLE, 4) AS missing_share, round(s.mean, 2) AS mean,
         round(s.std, 2) AS std, c.outliers, round(c.outliers / n.rows::DOUBLE, 4) AS outlier_share, c.range_violations
  FROM stats s JOIN counts c USING (feature), n),
pen AS (
  SELECT *, CAST((missing_share > 0.05::DOUBLE)::INT + (outlier_share > 0.15::DOUBLE)::INT + (range_violations > 0)::INT AS INTEGER) AS penalties
  FROM prof)
"""

DATA_QUALITY_RUN_SQL = (
    "WITH "
    + _QUALITY_SAMPLE_CTE
    + """
SELECT feature, missing, missing_share, mean, std, outliers, outlier_share, range_violations, penalties,
       round(1 - sum(penalties) OVER () / 24.0::DOUBLE, 4) AS quality_score,
       round(1 - sum(penalties) OVER () / 24.0::DOUBLE, 4) < 0.8::DOUBLE AS alert
FROM pen
"""
)

_NUMERIC_JSON = "('DOUBLE', 'UBIGINT', 'BIGINT')"
_INTEGER_JSON = "('UBIGINT', 'BIGINT')"

LOAD_REPORT_HISTORY_SQL = f"""
WITH a AS (
  SELECT *, CASE WHEN coalesce(json_valid(metrics), false) AND json_type(metrics) = 'OBJECT' THEN metrics END AS m
  FROM fairness_audits),
g AS (
  SELECT id, m, unnest(json_keys(m, '$.groups')) AS k
  FROM a WHERE json_type(m -> '$.groups') = 'OBJECT'),
gv AS (
  SELECT id, k, m -> ('$.groups."' || k || '"') AS v FROM g),
gm AS (
  SELECT id, map_from_entries(list({{'k': k, 'v': {{
           'sample_size': CASE WHEN json_type(v -> '$.sample_size') IN {_INTEGER_JSON} THEN CAST(v ->> '$.sample_size' AS BIGINT) END,
           'positive_rate': CASE WHEN json_type(v -> '$.positive_rate') IN {_NUMERIC_JSON} THEN CAST(v ->> '$.positive_rate' AS DOUBLE) END,
           'avg_confidence': CASE WHEN json_type(v -> '$.avg_confidence') IN {_NUMERIC_JSON} THEN CAST(v ->> '$.avg_confidence' AS DOUBLE) END
         }}}})) AS groups
  FROM gv GROUP BY id)
SELECT a.id, a.client_id, a.timestamp, a.model_name, a.protected_attribute, a.status, a.m IS NOT NULL AS parse_ok,
       CASE WHEN json_type(a.m -> '$.disparate_impact') IN {_NUMERIC_JSON}
            THEN CAST(a.m ->> '$.disparate_impact' AS DOUBLE) END AS disparate_impact,
       CASE WHEN json_type(a.m -> '$.passes_80_rule') = 'BOOLEAN'
            THEN CAST(a.m ->> '$.passes_80_rule' AS BOOLEAN) END AS passes_80_rule,
       gm.groups,
       CAST(coalesce(cardinality(gm.groups), 0) AS INTEGER) AS n_groups
FROM a LEFT JOIN gm USING (id)
"""

EXPORT_LOG_CSV_SQL = """
SELECT id, CAST(timestamp AS TIMESTAMP) AS ts, patient_id,
       CASE WHEN isnan(pregnancies) THEN NULL ELSE pregnancies END AS pregnancies,
       CASE WHEN isnan(glucose) THEN NULL ELSE glucose END AS glucose,
       CASE WHEN isnan(blood_pressure) THEN NULL ELSE blood_pressure END AS blood_pressure,
       CASE WHEN isnan(skin_thickness) THEN NULL ELSE skin_thickness END AS skin_thickness,
       CASE WHEN isnan(insulin) THEN NULL ELSE insulin END AS insulin,
       CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi,
       CASE WHEN isnan(diabetes_pedigree) THEN NULL ELSE diabetes_pedigree END AS diabetes_pedigree,
       CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
       prediction, prediction_label, confidence, model_version
FROM scored_subjects
"""
