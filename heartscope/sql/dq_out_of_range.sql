SELECT column_name, 'out_of_range' AS check_type, CAST(n AS DOUBLE) AS check_value,
       'Plausible from ' || lo || ' to ' || hi AS check_detail, CASE WHEN n = 0 THEN 1 ELSE 0 END AS passed
FROM (
    SELECT 'age' AS column_name, 18 AS lo, 100 AS hi, count(*) FILTER (WHERE age < 18 OR age > 100) AS n FROM num
    UNION ALL SELECT 'trestbps', 70, 220, count(*) FILTER (WHERE trestbps < 70 OR trestbps > 220) FROM num
    UNION ALL SELECT 'chol', 80, 700, count(*) FILTER (WHERE chol < 80 OR chol > 700) FROM num
    UNION ALL SELECT 'thalach', 50, 230, count(*) FILTER (WHERE thalach < 50 OR thalach > 230) FROM num
    UNION ALL SELECT 'oldpeak', 0, 7, count(*) FILTER (WHERE oldpeak_raw < 0 OR oldpeak_raw > 7) FROM num
)
