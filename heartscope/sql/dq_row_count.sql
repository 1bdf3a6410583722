SELECT '__table__' AS column_name, 'row_count' AS check_type, CAST(n AS DOUBLE) AS check_value,
       'Expected ' || e || ' rows' AS check_detail, CASE WHEN n = e THEN 1 ELSE 0 END AS passed
FROM (SELECT count(*) AS n FROM current), (SELECT count(DISTINCT record_id) AS e FROM intake_lines)
