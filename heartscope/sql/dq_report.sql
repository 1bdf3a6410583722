WITH b AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY column_name, check_type ORDER BY check_id) AS rn_
        FROM dq_checks WHERE run_timestamp = (SELECT max(run_timestamp) FROM dq_checks))
    WHERE rn_ = 1)
SELECT check_type, count(*) AS checks, count(*) FILTER (WHERE passed = 1) AS passed,
       count(*) FILTER (WHERE passed = 0) AS failed
FROM b GROUP BY ROLLUP (check_type)
