WITH landed AS (
    SELECT upper(trim(site_code)) AS site_code, exam_time, received_at FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn_ FROM intake_lines) WHERE rn_ = 1
),
lag AS (
    SELECT site_code, CAST(trunc((epoch_us(received_at) - epoch_us(exam_time)) / 1000000.0) AS BIGINT) AS lag
    FROM landed WHERE exam_time IS NOT NULL
)
SELECT site_code, count(*) AS lines, count(*) FILTER (WHERE lag > 30 * 86400) AS late_lines,
       max(lag) AS max_lag_seconds, quantile_cont(lag, 0.5) AS median_lag_seconds
FROM lag GROUP BY site_code
