SELECT column_name, 'missing_count' AS check_type, CAST(sum(m) AS DOUBLE) AS check_value,
       'Records without a value: ' || CAST(sum(m) AS BIGINT) AS check_detail,
       1 AS passed
FROM (
    SELECT * FROM (
        SELECT record_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, num
        FROM current)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang,
                                                 oldpeak, slope, ca, thal, num))
) AS u, LATERAL (SELECT CASE WHEN v IS NULL OR trim(v) = '' OR trim(v) = '?' THEN 1 ELSE 0 END AS m)
GROUP BY column_name
