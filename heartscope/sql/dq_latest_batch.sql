SELECT check_id, run_timestamp, column_name, check_type, check_value, check_detail, passed FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name, check_type ORDER BY check_id) AS rn_
    FROM dq_checks WHERE run_timestamp = (SELECT max(run_timestamp) FROM dq_checks))
WHERE rn_ = 1
