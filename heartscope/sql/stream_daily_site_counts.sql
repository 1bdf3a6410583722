WITH landed AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn_ FROM intake_lines) WHERE rn_ = 1
)
SELECT upper(trim(site_code)) AS site_code, CAST(timezone('UTC', exam_time) AS DATE) AS exam_day, count(*) AS lines,
       count(DISTINCT record_id) AS records,
       count(*) FILTER (WHERE regexp_full_match(trim(num), '-?[0-9]+(\.[0-9]+)?') AND CAST(trim(num) AS DOUBLE) >= 1)
           AS positives
FROM landed
WHERE exam_time IS NOT NULL AND epoch_us(received_at) - epoch_us(exam_time) <= CAST(2592000000000 AS BIGINT)
GROUP BY ALL
