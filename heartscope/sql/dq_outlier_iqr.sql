WITH v AS (
    SELECT column_name, x FROM (SELECT age, trestbps, chol, thalach, oldpeak_raw AS oldpeak FROM num)
    UNPIVOT (x FOR column_name IN (age, trestbps, chol, thalach, oldpeak))
),
q AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY column_name
),
fences AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, 'outlier_iqr' AS check_type,
       CAST(count(*) FILTER (WHERE v.x < f.lo OR v.x > f.hi) AS DOUBLE) AS check_value,
       'Outside [' || printf('%.1f', round(CAST(CAST(f.lo AS VARCHAR) AS DECIMAL(38, 18)), 1)) || ', ' || printf('%.1f', round(CAST(CAST(f.hi AS VARCHAR) AS DECIMAL(38, 18)), 1)) || '] (Tukey 1.5*IQR)' AS check_detail,
       1 AS passed
FROM fences f JOIN v USING (column_name)
GROUP BY f.column_name, f.lo, f.hi
