WITH b AS (
    SELECT model_run_id, predicted_probability, true_label,
           CASE WHEN predicted_probability * 100 >= 0 AND predicted_probability * 100 < 30 THEN 'low'
                WHEN predicted_probability * 100 >= 30 AND predicted_probability * 100 < 50 THEN 'moderate'
                WHEN predicted_probability * 100 >= 50 AND predicted_probability * 100 < 70 THEN 'elevated'
                WHEN predicted_probability * 100 >= 70 AND predicted_probability * 100 <= 100 THEN 'high' END AS risk_band
    FROM dpred
)
SELECT model_run_id, risk_band, count(*) AS n, count(*) FILTER (WHERE true_label = 1) AS positives,
       CAST(count(*) FILTER (WHERE true_label = 1) AS DOUBLE) / count(*) AS prevalence,
       avg(predicted_probability) AS mean_probability
FROM b GROUP BY model_run_id, risk_band
