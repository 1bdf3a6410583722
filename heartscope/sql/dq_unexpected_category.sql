WITH codes AS (
    SELECT column_name, CAST(trunc(v) AS BIGINT) AS code FROM (
        SELECT sex, cp, fbs, restecg, exang, slope, num FROM num)
    UNPIVOT (v FOR column_name IN (sex, cp, fbs, restecg, exang, slope, num))
),
allowed(column_name, code) AS (
    VALUES ('sex', 0), ('sex', 1), ('cp', 1), ('cp', 2), ('cp', 3), ('cp', 4), ('fbs', 0), ('fbs', 1),
           ('restecg', 0), ('restecg', 1), ('restecg', 2), ('exang', 0), ('exang', 1),
           ('slope', 1), ('slope', 2), ('slope', 3), ('num', 0), ('num', 1), ('num', 2), ('num', 3), ('num', 4)
),
bad AS (
    SELECT DISTINCT c.column_name, c.code FROM codes c
    WHERE NOT EXISTS (SELECT 1 FROM allowed a WHERE a.column_name = c.column_name AND a.code = c.code)
),
fields(column_name) AS (VALUES ('sex'), ('cp'), ('fbs'), ('restecg'), ('exang'), ('slope'), ('num'))
SELECT f.column_name, 'unexpected_category' AS check_type, CAST(count(b.code) AS DOUBLE) AS check_value,
       CASE WHEN count(b.code) = 0 THEN 'Unexpected values: none'
            ELSE 'Unexpected values: ' || string_agg(CAST(b.code AS VARCHAR), ', ' ORDER BY b.code) END AS check_detail,
       CASE WHEN count(b.code) = 0 THEN 1 ELSE 0 END AS passed
FROM fields f LEFT JOIN bad b ON b.column_name = f.column_name
GROUP BY f.column_name
