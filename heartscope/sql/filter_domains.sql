SELECT 'age' AS filter, CAST(min(age) AS DOUBLE) AS min_value, CAST(max(age) AS DOUBLE) AS max_value,
       CAST(NULL AS VARCHAR[]) AS levels FROM clean
UNION ALL SELECT 'sex', NULL, NULL, list_sort(list_distinct(list(sex))) FROM clean
UNION ALL SELECT 'cp', NULL, NULL, list_sort(list_distinct(list(cp))) FROM clean
UNION ALL SELECT 'model_type', NULL, NULL, list_sort(list_distinct(list(model_type))) FROM model_runs
