WITH newest AS (
    SELECT model_run_id, model_type FROM model_runs ORDER BY run_timestamp DESC, model_run_id DESC LIMIT 1
),
p AS (SELECT d.*, n.model_type FROM dpred d JOIN newest n USING (model_run_id))
SELECT c.record_id, c.age, c.sex, c.cp, c.target_binary, p.model_run_id, p.model_type, p.predicted_probability,
       p.predicted_class
FROM clean c LEFT JOIN p USING (record_id)
