WITH lp AS (SELECT p.*, l.model_type FROM dpred p JOIN latest l USING (model_run_id)),
j AS (SELECT lp.*, b.sex, b.cp, b.age_band FROM lp LEFT JOIN banded b USING (record_id)),
long AS (
    SELECT model_type, 'sex' AS subgroup_type, sex AS subgroup, predicted_probability AS p, true_label FROM j WHERE sex IS NOT NULL
    UNION ALL SELECT model_type, 'age_band', age_band, predicted_probability, true_label FROM j WHERE age_band IS NOT NULL
    UNION ALL SELECT model_type, 'cp', cp, predicted_probability, true_label FROM j WHERE cp IS NOT NULL
),
counts AS (
    SELECT model_type, subgroup_type, subgroup, p, sum(CASE WHEN true_label = 1 THEN 1 ELSE 0 END) AS pos,
           sum(CASE WHEN true_label = 1 THEN 0 ELSE 1 END) AS neg
    FROM long GROUP BY ALL
),
cum AS (
    SELECT *, sum(pos) OVER w AS tp, sum(pos) OVER g AS tot_pos, sum(neg) OVER g AS tot_neg
    FROM counts
    WINDOW w AS (PARTITION BY model_type, subgroup_type, subgroup ORDER BY p DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           g AS (PARTITION BY model_type, subgroup_type, subgroup)
)
SELECT model_type, subgroup_type, subgroup, max(tot_pos) + max(tot_neg) AS n,
       round(sum(neg * ((tp - pos) + pos / 2.0)) / (CAST(max(tot_pos) AS DOUBLE) * max(tot_neg)), 3) AS roc_auc,
       round(CAST(sum(CASE WHEN p >= 0.5 THEN pos ELSE 0 END) AS DOUBLE) / max(tot_pos), 3) AS recall_at_threshold
FROM cum GROUP BY model_type, subgroup_type, subgroup
HAVING max(tot_pos) + max(tot_neg) >= 10 AND max(tot_pos) > 0 AND max(tot_neg) > 0
