SELECT '__table__' AS column_name, 'duplicate_rows' AS check_type, CAST(n - g AS DOUBLE) AS check_value,
       'Copies after the first, ignoring record_id' AS check_detail, CASE WHEN n = g THEN 1 ELSE 0 END AS passed
FROM (SELECT count(*) AS n FROM current),
     (SELECT count(*) AS g FROM (SELECT DISTINCT age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak,
                                                 slope, ca, thal, num FROM current))
