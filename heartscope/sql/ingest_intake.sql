SELECT record_id, upper(trim(site_code)) AS site_code, source_file, line_no, exam_time, received_at,
       age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, num
FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn_ FROM intake_lines)
WHERE rn_ = 1
