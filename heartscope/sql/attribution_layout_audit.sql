WITH s AS (SELECT * FROM model_slots WHERE feature_name <> '__intercept__'
           AND model_run_id IN (SELECT model_run_id FROM attributions)),
k AS (SELECT model_run_id, feature_name FROM s UNION SELECT model_run_id, feature_name FROM dattr),
n AS (
    SELECT k.*, (SELECT count(*) FROM s WHERE s.model_run_id = k.model_run_id AND s.feature_name = k.feature_name) AS slots,
           (SELECT count(*) FROM dattr a WHERE a.model_run_id = k.model_run_id AND a.feature_name = k.feature_name) AS records
    FROM k
),
levels AS (SELECT model_run_id, feature_name, list(level) AS levels FROM s WHERE level IS NOT NULL GROUP BY ALL),
bad AS (
    SELECT model_run_id, feature_name, count(*) AS unencoded_records FROM dattr JOIN levels USING (model_run_id, feature_name)
    WHERE feature_value IS NOT NULL AND NOT list_contains(levels, feature_value) GROUP BY ALL
)
SELECT n.model_run_id, n.feature_name, n.slots, n.records, coalesce(unencoded_records, 0) AS unencoded_records,
       CASE WHEN slots = 0 THEN 'no slots' WHEN records = 0 THEN 'never attributed'
            WHEN coalesce(unencoded_records, 0) > 0 THEN 'unencoded values' ELSE 'matched' END AS status
FROM n LEFT JOIN bad USING (model_run_id, feature_name)
