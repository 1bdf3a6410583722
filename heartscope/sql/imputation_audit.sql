SELECT 'ca' AS column_name, record_id FROM clean WHERE ca_was_imputed = 1
UNION ALL
SELECT 'thal' AS column_name, record_id FROM clean WHERE thal_was_imputed = 1
