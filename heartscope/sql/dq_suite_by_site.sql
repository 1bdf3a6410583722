WITH sites AS (SELECT DISTINCT site_code FROM current),
f(column_name) AS (VALUES ('age'), ('sex'), ('cp'), ('trestbps'), ('chol'), ('fbs'), ('restecg'), ('thalach'),
                          ('exang'), ('oldpeak'), ('slope'), ('ca'), ('thal'), ('num')),
raw AS (
    SELECT site_code, column_name, v FROM (
        SELECT site_code, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, num FROM current)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak,
                                                 slope, ca, thal, num))
),
missing AS (
    SELECT site_code, column_name, 'missing_count' AS check_type,
           CAST(count(*) FILTER (WHERE v IS NULL OR trim(v) = '' OR trim(v) = '?') AS DOUBLE) AS check_value,
           'Records without a value: ' || count(*) FILTER (WHERE v IS NULL OR trim(v) = '' OR trim(v) = '?') AS check_detail,
           1 AS passed
    FROM raw GROUP BY ALL
),
parsed AS (
    SELECT site_code, column_name, v,
           CASE WHEN regexp_full_match(trim(v), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(v) AS DOUBLE) END AS x
    FROM raw
),
allowed(column_name, code) AS (
    VALUES ('sex', 0), ('sex', 1), ('cp', 1), ('cp', 2), ('cp', 3), ('cp', 4), ('fbs', 0), ('fbs', 1),
           ('restecg', 0), ('restecg', 1), ('restecg', 2), ('exang', 0), ('exang', 1),
           ('slope', 1), ('slope', 2), ('slope', 3), ('num', 0), ('num', 1), ('num', 2), ('num', 3), ('num', 4)
),
coded(column_name) AS (VALUES ('sex'), ('cp'), ('fbs'), ('restecg'), ('exang'), ('slope'), ('num')),
bad AS (
    SELECT DISTINCT p.site_code, p.column_name, CAST(trunc(p.x) AS BIGINT) AS code FROM parsed p
    WHERE p.x IS NOT NULL AND p.column_name IN (SELECT column_name FROM coded)
      AND NOT EXISTS (SELECT 1 FROM allowed a WHERE a.column_name = p.column_name AND a.code = CAST(trunc(p.x) AS BIGINT))
),
category AS (
    SELECT s.site_code, c.column_name, 'unexpected_category' AS check_type,
           CAST(count(b.code) AS DOUBLE) AS check_value,
           CASE WHEN count(b.code) = 0 THEN 'Unexpected values: none'
                ELSE 'Unexpected values: ' || string_agg(CAST(b.code AS VARCHAR), ', ' ORDER BY b.code) END AS check_detail,
           CASE WHEN count(b.code) = 0 THEN 1 ELSE 0 END AS passed
    FROM sites s CROSS JOIN coded c LEFT JOIN bad b ON b.site_code = s.site_code AND b.column_name = c.column_name
    GROUP BY ALL
),
val AS (
    SELECT site_code, column_name, 'unexpected_value' AS check_type,
           CAST(count(*) FILTER (WHERE v IS NULL OR (column_name = 'ca' AND v NOT IN ('0.0', '1.0', '2.0', '3.0', '?'))
                                 OR (column_name = 'thal' AND v NOT IN ('3.0', '6.0', '7.0', '?'))) AS DOUBLE) AS check_value,
           'Records with any other text than the allowed: ' || count(*) FILTER (WHERE v IS NULL OR (column_name = 'ca' AND v NOT IN ('0.0', '1.0', '2.0', '3.0', '?'))
                                 OR (column_name = 'thal' AND v NOT IN ('3.0', '6.0', '7.0', '?'))) AS check_detail
    FROM raw WHERE column_name IN ('ca', 'thal') GROUP BY ALL
),
rng(column_name, lo, hi) AS (VALUES ('age', 18, 100), ('trestbps', 70, 220), ('chol', 80, 700), ('thalach', 50, 230),
                                    ('oldpeak', 0, 7)),
ranges AS (
    SELECT p.site_code, p.column_name, 'out_of_range' AS check_type,
           CAST(count(*) FILTER (WHERE p.x < r.lo OR p.x > r.hi) AS DOUBLE) AS check_value,
           'Plausible from ' || r.lo || ' to ' || r.hi AS check_detail
    FROM parsed p JOIN rng r USING (column_name) GROUP BY ALL
),
q AS (
    SELECT site_code, column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM parsed WHERE column_name IN (SELECT column_name FROM rng) GROUP BY ALL
),
iqr AS (
    SELECT p.site_code, p.column_name, 'outlier_iqr' AS check_type,
           CAST(count(*) FILTER (WHERE p.x < q.q1 - 1.5 * (q.q3 - q.q1) OR p.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS DOUBLE) AS check_value,
           CASE WHEN any_value(q.q1) IS NULL THEN 'No values'
                ELSE 'Outside [' || printf('%.1f', round(CAST(CAST(any_value(q.q1 - 1.5 * (q.q3 - q.q1)) AS VARCHAR) AS DECIMAL(38, 18)), 1))
                     || ', ' || printf('%.1f', round(CAST(CAST(any_value(q.q3 + 1.5 * (q.q3 - q.q1)) AS VARCHAR) AS DECIMAL(38, 18)), 1))
                     || '] (Tukey 1.5*IQR)' END AS check_detail,
           1 AS passed
    FROM parsed p JOIN q USING (site_code, column_name) GROUP BY ALL
),
dup AS (
    SELECT site_code, '__table__' AS column_name, 'duplicate_rows' AS check_type, CAST(count(*) - count(DISTINCT k) AS DOUBLE) AS check_value,
           'Copies after the first, ignoring record_id' AS check_detail
    FROM (SELECT site_code, [age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, num]::VARCHAR AS k,
                 [age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, num] AS kk FROM current)
    GROUP BY site_code
),
rc AS (SELECT site_code, '__table__' AS column_name, 'row_count' AS check_type, CAST(count(*) AS DOUBLE) AS check_value,
              count(*) || ' records' AS check_detail, 1 AS passed
       FROM current GROUP BY site_code)
SELECT site_code, column_name, check_type, check_value, check_detail, passed FROM missing
UNION ALL SELECT site_code, column_name, check_type, check_value, check_detail, passed FROM category
UNION ALL SELECT site_code, column_name, check_type, check_value, check_detail, CASE WHEN check_value = 0 THEN 1 ELSE 0 END FROM val
UNION ALL SELECT site_code, column_name, check_type, check_value, check_detail, CASE WHEN check_value = 0 THEN 1 ELSE 0 END FROM ranges
UNION ALL SELECT site_code, column_name, check_type, check_value, check_detail, passed FROM iqr
UNION ALL SELECT site_code, column_name, check_type, check_value, check_detail, CASE WHEN check_value = 0 THEN 1 ELSE 0 END FROM dup
UNION ALL SELECT site_code, column_name, check_type, check_value, check_detail, passed FROM rc
