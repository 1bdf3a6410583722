WITH
current AS (
    SELECT record_id, upper(trim(site_code)) AS site_code, source_file, line_no, exam_time, received_at,
           age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, num
    FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id
                                     ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn_
        FROM intake_lines)
    WHERE rn_ = 1
),
num AS (
    SELECT record_id, site_code,
        CASE WHEN regexp_full_match(trim(age), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(age) AS DOUBLE) END AS age,
        CASE WHEN regexp_full_match(trim(sex), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(sex) AS DOUBLE) END AS sex,
        CASE WHEN regexp_full_match(trim(cp), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(cp) AS DOUBLE) END AS cp,
        CASE WHEN regexp_full_match(trim(trestbps), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(trestbps) AS DOUBLE) END AS trestbps,
        CASE WHEN regexp_full_match(trim(chol), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(chol) AS DOUBLE) END AS chol,
        CASE WHEN regexp_full_match(trim(fbs), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(fbs) AS DOUBLE) END AS fbs,
        CASE WHEN regexp_full_match(trim(restecg), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(restecg) AS DOUBLE) END AS restecg,
        CASE WHEN regexp_full_match(trim(thalach), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(thalach) AS DOUBLE) END AS thalach,
        CASE WHEN regexp_full_match(trim(exang), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(exang) AS DOUBLE) END AS exang,
        CASE WHEN regexp_full_match(trim(oldpeak), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(CAST(trim(oldpeak) AS DECIMAL(38, 18)), 1) AS DOUBLE) END AS oldpeak,
        CASE WHEN regexp_full_match(trim(oldpeak), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(oldpeak) AS DOUBLE) END AS oldpeak_raw,
        CASE WHEN regexp_full_match(trim(slope), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(slope) AS DOUBLE) END AS slope,
        CASE WHEN regexp_full_match(trim(ca), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(ca) AS DOUBLE) END AS ca,
        CASE WHEN regexp_full_match(trim(thal), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(thal) AS DOUBLE) END AS thal,
        CASE WHEN regexp_full_match(trim(num), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(num) AS DOUBLE) END AS num
    FROM current
),
fills AS (
    SELECT (SELECT quantile_cont(ca, 0.5) FROM num) AS ca_fill,
           (SELECT CAST(trunc(thal) AS INTEGER) AS c FROM num WHERE thal IS NOT NULL
            GROUP BY c ORDER BY count(*) DESC, c LIMIT 1) AS thal_fill
),
clean AS (
    SELECT record_id,
        CAST(trunc(age) AS INTEGER) AS age,
        CASE CAST(trunc(sex) AS INTEGER) WHEN 0 THEN 'female' WHEN 1 THEN 'male' END AS sex,
        CASE CAST(trunc(cp) AS INTEGER) WHEN 1 THEN 'typical_angina' WHEN 2 THEN 'atypical_angina'
             WHEN 3 THEN 'non_anginal_pain' WHEN 4 THEN 'asymptomatic' END AS cp,
        CAST(trunc(trestbps) AS INTEGER) AS trestbps,
        CAST(trunc(chol) AS INTEGER) AS chol,
        CAST(trunc(fbs) AS INTEGER) AS fbs,
        CASE CAST(trunc(restecg) AS INTEGER) WHEN 0 THEN 'normal' WHEN 1 THEN 'st_t_abnormality'
             WHEN 2 THEN 'lv_hypertrophy' END AS restecg,
        CAST(trunc(thalach) AS INTEGER) AS thalach,
        CAST(trunc(exang) AS INTEGER) AS exang,
        oldpeak,
        CASE CAST(trunc(slope) AS INTEGER) WHEN 1 THEN 'upsloping' WHEN 2 THEN 'flat' WHEN 3 THEN 'downsloping' END AS slope,
        CAST(trunc(coalesce(ca, fills.ca_fill)) AS INTEGER) AS ca,
        CASE coalesce(CAST(trunc(thal) AS INTEGER), fills.thal_fill) WHEN 3 THEN 'normal' WHEN 6 THEN 'fixed_defect'
             WHEN 7 THEN 'reversable_defect' END AS thal,
        CAST(trunc(num) AS INTEGER) AS num,
        CASE WHEN num IS NULL THEN NULL WHEN CAST(trunc(num) AS INTEGER) >= 1 THEN 1 ELSE 0 END AS target_binary,
        CASE WHEN ca IS NULL AND fills.ca_fill IS NOT NULL THEN 1 ELSE 0 END AS ca_was_imputed,
        CASE WHEN thal IS NULL AND fills.thal_fill IS NOT NULL THEN 1 ELSE 0 END AS thal_was_imputed,
        site_code
    FROM num, fills
),
banded AS (
    SELECT *, CASE WHEN age > 0 AND age <= 39 THEN '<40' WHEN age > 39 AND age <= 49 THEN '40-49'
                   WHEN age > 49 AND age <= 59 THEN '50-59' WHEN age > 59 AND age <= 69 THEN '60-69'
                   WHEN age > 69 AND age <= 120 THEN '70+' END AS age_band
    FROM clean
),
dpred AS (SELECT DISTINCT * FROM predictions),
dattr AS (SELECT DISTINCT * FROM attributions),
latest AS (
    SELECT model_type, model_run_id, run_timestamp FROM (
        SELECT *, row_number() OVER (PARTITION BY model_type ORDER BY run_timestamp DESC, model_run_id DESC) AS rn_
        FROM model_runs) WHERE rn_ = 1
),
score_counts AS (
    SELECT model_run_id, predicted_probability AS p,
           sum(CASE WHEN true_label = 1 THEN 1 ELSE 0 END) AS pos,
           sum(CASE WHEN true_label = 1 THEN 0 ELSE 1 END) AS neg
    FROM dpred GROUP BY model_run_id, predicted_probability
),
score_cum AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
           sum(pos) OVER (PARTITION BY model_run_id) AS tot_pos, sum(neg) OVER (PARTITION BY model_run_id) AS tot_neg
    FROM score_counts
    WINDOW w AS (PARTITION BY model_run_id ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
