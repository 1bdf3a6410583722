WITH run AS (
    SELECT model_run_id FROM model_runs WHERE model_type = 'logistic_regression'
    ORDER BY run_timestamp DESC, model_run_id DESC LIMIT 1
)
SELECT record_id,
       CASE WHEN predicted_probability >= 0.5 AND true_label = 1 THEN 'true_positive'
            WHEN predicted_probability >= 0.5 AND true_label = 0 THEN 'false_positive'
            WHEN predicted_probability < 0.5 AND true_label = 0 THEN 'true_negative'
            WHEN predicted_probability < 0.5 AND true_label = 1 THEN 'false_negative' END AS outcome
FROM dpred WHERE model_run_id = (SELECT model_run_id FROM run)
