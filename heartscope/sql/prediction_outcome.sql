SELECT model_run_id, record_id, predicted_probability, true_label,
       CASE WHEN predicted_probability >= 0.5 THEN 1 ELSE 0 END AS predicted_class,
       CASE WHEN predicted_probability >= 0.5 AND true_label = 1 THEN 'true_positive'
            WHEN predicted_probability >= 0.5 AND true_label = 0 THEN 'false_positive'
            WHEN predicted_probability < 0.5 AND true_label = 0 THEN 'true_negative'
            WHEN predicted_probability < 0.5 AND true_label = 1 THEN 'false_negative' END AS outcome
FROM dpred
