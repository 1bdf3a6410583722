SELECT 'pred_repeated_key' AS rule,
       (SELECT count(*) FROM predictions) - (SELECT count(*) FROM (SELECT DISTINCT model_run_id, record_id FROM predictions)) AS violations
UNION ALL SELECT 'pred_unknown_run', (SELECT count(*) FROM predictions WHERE model_run_id NOT IN (SELECT model_run_id FROM model_runs))
UNION ALL SELECT 'pred_unknown_record', (SELECT count(*) FROM predictions WHERE record_id NOT IN (SELECT record_id FROM current))
UNION ALL SELECT 'pred_bad_probability', (SELECT count(*) FROM predictions WHERE predicted_probability < 0 OR predicted_probability > 1)
UNION ALL SELECT 'pred_bad_class', (SELECT count(*) FROM predictions WHERE predicted_class NOT IN (0, 1) OR true_label NOT IN (0, 1))
UNION ALL SELECT 'pred_bad_fold', (SELECT count(*) FROM predictions p LEFT JOIN model_runs r USING (model_run_id)
                                   WHERE p.fold < 1 OR p.fold > coalesce(r.cv_folds, 10))
UNION ALL SELECT 'attr_repeated_key',
       (SELECT count(*) FROM attributions) - (SELECT count(*) FROM (SELECT DISTINCT model_run_id, record_id, feature_name FROM attributions))
UNION ALL SELECT 'attr_unknown_run', (SELECT count(*) FROM attributions WHERE model_run_id NOT IN (SELECT model_run_id FROM model_runs))
UNION ALL SELECT 'attr_unknown_record', (SELECT count(*) FROM attributions WHERE record_id NOT IN (SELECT record_id FROM current))
UNION ALL SELECT 'intake_unknown_site', (SELECT count(*) FROM current WHERE site_code NOT IN (SELECT site_code FROM screening_sites))
