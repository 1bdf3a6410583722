WITH failed AS (
    SELECT
        (CASE WHEN (SELECT count(*) FROM current) <> (SELECT count(DISTINCT record_id) FROM intake_lines) THEN 1 ELSE 0 END)
      + (CASE WHEN (SELECT count(*) FROM current) > (SELECT count(*) FROM (
                SELECT DISTINCT age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, num
                FROM current)) THEN 1 ELSE 0 END)
      + (SELECT count(DISTINCT column_name) FROM (
            SELECT column_name, CAST(trunc(v) AS BIGINT) AS code FROM (
                SELECT sex, cp, fbs, restecg, exang, slope, num FROM num)
            UNPIVOT (v FOR column_name IN (sex, cp, fbs, restecg, exang, slope, num))) c
         WHERE NOT ((column_name IN ('sex', 'fbs', 'exang') AND code IN (0, 1))
                 OR (column_name = 'cp' AND code IN (1, 2, 3, 4))
                 OR (column_name = 'restecg' AND code IN (0, 1, 2))
                 OR (column_name = 'slope' AND code IN (1, 2, 3))
                 OR (column_name = 'num' AND code IN (0, 1, 2, 3, 4))))
      + (CASE WHEN (SELECT count(*) FROM current WHERE ca IS NULL OR ca NOT IN ('0.0', '1.0', '2.0', '3.0', '?')) > 0 THEN 1 ELSE 0 END)
      + (CASE WHEN (SELECT count(*) FROM current WHERE thal IS NULL OR thal NOT IN ('3.0', '6.0', '7.0', '?')) > 0 THEN 1 ELSE 0 END)
      + (SELECT (CASE WHEN count(*) FILTER (WHERE age < 18 OR age > 100) > 0 THEN 1 ELSE 0 END)
              + (CASE WHEN count(*) FILTER (WHERE trestbps < 70 OR trestbps > 220) > 0 THEN 1 ELSE 0 END)
              + (CASE WHEN count(*) FILTER (WHERE chol < 80 OR chol > 700) > 0 THEN 1 ELSE 0 END)
              + (CASE WHEN count(*) FILTER (WHERE thalach < 50 OR thalach > 230) > 0 THEN 1 ELSE 0 END)
              + (CASE WHEN count(*) FILTER (WHERE oldpeak_raw < 0 OR oldpeak_raw > 7) > 0 THEN 1 ELSE 0 END)
         FROM num) AS n
)
SELECT CAST(35 AS BIGINT) AS checks_written, CAST((SELECT n FROM failed) AS BIGINT) AS checks_failed,
       (SELECT count(*) FROM clean) AS cohort_rows, (SELECT count(*) FROM clean WHERE target_binary = 1) AS positives,
       (SELECT CAST(sum(ca_was_imputed) AS BIGINT) FROM clean) AS ca_imputed,
       (SELECT CAST(sum(thal_was_imputed) AS BIGINT) FROM clean) AS thal_imputed
