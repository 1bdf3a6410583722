WITH o AS (
    SELECT model_run_id, record_id, predicted_probability,
           CASE WHEN predicted_probability >= 0.5 AND true_label = 1 THEN 'true_positive'
                WHEN predicted_probability < 0.5 AND true_label = 1 THEN 'false_negative' END AS outcome
    FROM dpred
)
SELECT model_run_id, outcome, record_id, predicted_probability FROM (
    SELECT *, row_number() OVER (PARTITION BY model_run_id, outcome ORDER BY predicted_probability DESC, record_id) AS rn_
    FROM o WHERE outcome IS NOT NULL)
WHERE rn_ = 1
