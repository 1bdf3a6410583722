WITH sel AS (
    SELECT * FROM clean
    WHERE sex IN ('female', 'male')
      AND cp IN ('typical_angina', 'atypical_angina', 'non_anginal_pain', 'asymptomatic')
      AND age BETWEEN (SELECT min(age) FROM clean) AND (SELECT max(age) FROM clean))
SELECT (SELECT count(*) FROM sel) AS filtered,
       (SELECT count(*) FROM clean) AS total,
       (SELECT count(*) FROM sel WHERE target_binary = 1) AS positives,
       (SELECT CAST(count(*) FILTER (WHERE target_binary = 1) AS DOUBLE) / nullif(count(target_binary), 0) FROM sel)
           AS prevalence,
       (SELECT CAST(trunc(quantile_cont(age, 0.5)) AS INTEGER) FROM sel) AS median_age,
       (SELECT CAST(trunc(quantile_cont(chol, 0.5)) AS INTEGER) FROM sel) AS median_chol,
       (SELECT CAST(trunc(quantile_cont(thalach, 0.5)) AS INTEGER) FROM sel) AS median_thalach
