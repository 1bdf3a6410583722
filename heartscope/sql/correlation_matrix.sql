WITH long AS (
  SELECT record_id, feature, value
  FROM clean, LATERAL (VALUES ('age', CAST(age AS DOUBLE)),
              ('trestbps', CAST(trestbps AS DOUBLE)),
              ('chol', CAST(chol AS DOUBLE)),
              ('thalach', CAST(thalach AS DOUBLE)),
              ('oldpeak', CAST(oldpeak AS DOUBLE)),
              ('ca', CAST(ca AS DOUBLE)),
              ('fbs', CAST(fbs AS DOUBLE)),
              ('exang', CAST(exang AS DOUBLE)),
              ('target_binary', CAST(target_binary AS DOUBLE))) v(feature, value)
),
pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
  FROM long a JOIN long b USING (record_id) WHERE a.value IS NOT NULL AND b.value IS NOT NULL
),
names AS (SELECT DISTINCT feature FROM long)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN count(p.x) >= 2 AND var_pop(p.x) > 0 AND var_pop(p.y) > 0
            THEN CASE WHEN a.feature = b.feature THEN 1.0 ELSE corr(p.x, p.y) END END AS corr
FROM names a CROSS JOIN names b
LEFT JOIN pairs p ON p.feature_a = a.feature AND p.feature_b = b.feature
GROUP BY a.feature, b.feature
