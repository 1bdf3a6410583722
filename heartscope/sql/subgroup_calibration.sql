WITH lp AS (
    SELECT p.*, l.model_type FROM dpred p JOIN latest l USING (model_run_id) WHERE l.model_type <> 'dummy'
),
e AS (
    SELECT model_run_id, quantile_cont(predicted_probability, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
    FROM lp GROUP BY model_run_id
),
j AS (SELECT lp.*, b.sex, b.age_band FROM lp LEFT JOIN banded b USING (record_id)),
long AS (
    SELECT model_type, model_run_id, 'sex' AS subgroup_type, sex AS subgroup, predicted_probability, true_label
    FROM j WHERE sex IS NOT NULL
    UNION ALL
    SELECT model_type, model_run_id, 'age_band', age_band, predicted_probability, true_label FROM j WHERE age_band IS NOT NULL
)
SELECT l.model_type, l.model_run_id, l.subgroup_type, l.subgroup,
       CAST(len(list_filter(e.edges, lambda x: x < l.predicted_probability)) AS INTEGER) AS bin,
       count(*) AS n, avg(l.predicted_probability) AS prob_pred, avg(l.true_label) AS prob_true
FROM long l JOIN e USING (model_run_id)
GROUP BY ALL
