SELECT l.model_type, p.model_run_id, p.record_id, p.fold, p.predicted_probability,
       CASE WHEN p.predicted_probability >= 0.5 THEN 1 ELSE 0 END AS predicted_class, p.true_label,
       CASE p.true_label WHEN 1 THEN 'disease' WHEN 0 THEN 'no disease' END AS true_label_text,
       CASE WHEN p.predicted_probability >= 0.5 AND p.true_label = 1 THEN 'true_positive'
            WHEN p.predicted_probability >= 0.5 AND p.true_label = 0 THEN 'false_positive'
            WHEN p.predicted_probability < 0.5 AND p.true_label = 0 THEN 'true_negative'
            WHEN p.predicted_probability < 0.5 AND p.true_label = 1 THEN 'false_negative' END AS outcome,
       b.age, b.age_band, b.sex, b.cp
FROM dpred p JOIN latest l USING (model_run_id) JOIN banded b USING (record_id)
