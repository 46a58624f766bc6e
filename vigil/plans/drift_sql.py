"""Reference SQL (DuckDB) for the drift jobs in :mod:`vigil.plans.drift_jobs`.

The KS p-values (exact lattice-path probabilities) have no SQL form; the statistic
itself does, and tests compare it with ``KS_STATISTIC_SQL``."""

DISTRIBUTION_COMPARE_SQL = """
WITH vals AS (
  SELECT 'current' AS side, feature, value FROM (UNPIVOT scored_subjects ON pregnancies, glucose, blood_pressure,
         skin_thickness, insulin, bmi, diabetes_pedigree, age INTO NAME feature VALUE value) WHERE NOT isnan(value)
  UNION ALL
  SELECT 'reference', feature, value FROM (UNPIVOT training_records ON pregnancies, glucose, blood_pressure,
         skin_thickness, insulin, bmi, diabetes_pedigree, age INTO NAME feature VALUE value) WHERE NOT isnan(value)),
rng AS (SELECT side, feature, min(value) AS lo, max(value) AS hi, count(*) AS n FROM vals GROUP BY 1, 2),
bins AS (SELECT range::INTEGER AS bin FROM range(1, 21)),
grid AS (SELECT r.*, b.bin, (r.hi - r.lo) / 20.0::DOUBLE AS w FROM rng r, bins b WHERE r.hi > r.lo),
counted AS (
  SELECT v.side, v.feature,
         LEAST(CAST(floor((v.value - r.lo) / ((r.hi - r.lo) / 20.0::DOUBLE)) AS INTEGER) + 1, 20) AS bin, count(*) AS c
  FROM vals v JOIN rng r USING (side, feature) WHERE r.hi > r.lo GROUP BY 1, 2, 3)
SELECT g.side, g.feature, g.bin, g.lo + (g.bin - 1) * g.w AS lower,
       CASE WHEN g.bin = 20 THEN g.hi ELSE g.lo + g.bin * g.w END AS upper,
       coalesce(c.c, 0) AS count, coalesce(c.c, 0) / (g.n * g.w) AS density
FROM grid g LEFT JOIN counted c USING (side, feature, bin)
UNION ALL
SELECT side, feature, 1, lo, hi, n, NULL FROM rng WHERE hi = lo
"""


# Two-sample KS statistic per screening feature: scoring log against training records.
KS_STATISTIC_SQL = """
WITH vals AS (
  SELECT 'a' AS side, feature, value FROM (UNPIVOT scored_subjects ON pregnancies, glucose, blood_pressure,
         skin_thickness, insulin, bmi, diabetes_pedigree, age INTO NAME feature VALUE value) WHERE NOT isnan(value)
  UNION ALL
  SELECT 'b', feature, value FROM (UNPIVOT training_records ON pregnancies, glucose, blood_pressure,
         skin_thickness, insulin, bmi, diabetes_pedigree, age INTO NAME feature VALUE value) WHERE NOT isnan(value)),
c AS (SELECT feature, value, count(*) FILTER (WHERE side = 'a') AS ca, count(*) FILTER (WHERE side = 'b') AS cb
      FROM vals GROUP BY 1, 2),
t AS (SELECT feature, sum(ca) AS n, sum(cb) AS m FROM c GROUP BY 1),
cum AS (SELECT feature, value, sum(ca) OVER w AS fa, sum(cb) OVER w AS fb FROM c
        WINDOW w AS (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT feature, CAST(t.n AS BIGINT) AS n, CAST(t.m AS BIGINT) AS m, max(abs(fa / t.n::DOUBLE - fb / t.m::DOUBLE)) AS statistic
FROM cum JOIN t USING (feature) GROUP BY feature, t.n, t.m
"""
