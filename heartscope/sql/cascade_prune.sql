SELECT model_run_id, record_id, fold, predicted_class, predicted_probability, true_label FROM dpred
WHERE model_run_id IN (SELECT model_run_id FROM model_runs) AND record_id IN (SELECT record_id FROM current)
