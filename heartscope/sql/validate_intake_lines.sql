WITH landed AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn_ FROM intake_lines) WHERE rn_ = 1
),
p AS (
    SELECT source_file, line_no, record_id, exam_time,
        list_transform([age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, num],
            lambda x: CASE WHEN regexp_full_match(trim(x), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(x) AS DOUBLE) END) AS v,
        [age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, num] AS raw
    FROM landed
)
SELECT source_file, line_no, record_id,
    CASE WHEN exam_time IS NULL THEN 'no_exam_time'
         WHEN v[12] IS NULL THEN 'missing_label'
         WHEN trunc(v[2]) NOT IN (0, 1) OR trunc(v[3]) NOT IN (1, 2, 3, 4) OR trunc(v[6]) NOT IN (0, 1)
              OR trunc(v[7]) NOT IN (0, 1, 2) OR trunc(v[9]) NOT IN (0, 1) OR trunc(v[11]) NOT IN (1, 2, 3)
              OR trunc(v[12]) NOT IN (0, 1, 2, 3, 4) THEN 'bad_code'
         WHEN v[1] < 18 OR v[1] > 100 OR v[4] < 70 OR v[4] > 220 OR v[5] < 80 OR v[5] > 700
              OR v[8] < 50 OR v[8] > 230 OR v[10] < 0 OR v[10] > 7 THEN 'out_of_range'
         WHEN len(list_filter(list_zip(raw, v), lambda z: z[1] IS NOT NULL AND trim(z[1]) <> '' AND trim(z[1]) <> '?'
                                                    AND z[2] IS NULL)) > 0 THEN 'unparseable'
    END AS reason
FROM p
