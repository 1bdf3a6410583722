SELECT p.model_run_id, l.model_type, p.record_id, p.fold, p.predicted_class, p.predicted_probability, p.true_label
FROM dpred p JOIN latest l USING (model_run_id)
