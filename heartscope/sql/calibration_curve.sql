WITH d AS (
    SELECT p.* FROM dpred p JOIN model_runs r USING (model_run_id) WHERE r.model_type <> 'dummy'
),
e AS (
    SELECT model_run_id, quantile_cont(predicted_probability, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges,
           avg((predicted_probability - true_label) * (predicted_probability - true_label)) AS brier
    FROM d GROUP BY model_run_id
),
b AS (
    SELECT d.model_run_id, d.predicted_probability, d.true_label, e.brier,
           CAST(len(list_filter(e.edges, lambda x: x < d.predicted_probability)) AS INTEGER) AS bin
    FROM d JOIN e USING (model_run_id)
)
SELECT model_run_id, bin, count(*) AS n, avg(predicted_probability) AS prob_pred, avg(true_label) AS prob_true,
       any_value(brier) AS brier
FROM b GROUP BY model_run_id, bin
