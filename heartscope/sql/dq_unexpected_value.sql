SELECT 'ca' AS column_name, 'unexpected_value' AS check_type,
       CAST(count(*) FILTER (WHERE ca IS NULL OR ca NOT IN ('0.0', '1.0', '2.0', '3.0', '?')) AS DOUBLE) AS check_value,
       'Records with any other text than the allowed: ' || count(*) FILTER (WHERE ca IS NULL OR ca NOT IN ('0.0', '1.0', '2.0', '3.0', '?')) AS check_detail,
       CASE WHEN count(*) FILTER (WHERE ca IS NULL OR ca NOT IN ('0.0', '1.0', '2.0', '3.0', '?')) = 0 THEN 1 ELSE 0 END AS passed
FROM current
UNION ALL
SELECT 'thal', 'unexpected_value',
       CAST(count(*) FILTER (WHERE thal IS NULL OR thal NOT IN ('3.0', '6.0', '7.0', '?')) AS DOUBLE),
       'Records with any other text than the allowed: ' || count(*) FILTER (WHERE thal IS NULL OR thal NOT IN ('3.0', '6.0', '7.0', '?')),
       CASE WHEN count(*) FILTER (WHERE thal IS NULL OR thal NOT IN ('3.0', '6.0', '7.0', '?')) = 0 THEN 1 ELSE 0 END
FROM current
