WITH landed AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS copy FROM intake_lines) WHERE copy = 1),
texts AS (
  SELECT upper(trim(site_code)) AS site_code, received_at, source_file, line_no, field_name,
         trim(value, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS text
  FROM landed UNPIVOT INCLUDE NULLS (value FOR field_name IN (age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, num))
),
typed AS (
  SELECT *, CASE field_name WHEN 'num' THEN 0 ELSE 1 END AS declared,
         CASE WHEN text IS NULL OR text IN ('', '?') THEN NULL
              WHEN regexp_full_match(text, '-?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL THEN 0
              WHEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') THEN 1 ELSE 2 END AS width
  FROM texts
),
drifted AS (
  SELECT *, row_number() OVER (PARTITION BY site_code, field_name ORDER BY received_at, source_file, line_no) AS nth
  FROM typed WHERE width > declared
)
SELECT t.site_code, t.field_name, count(t.width) AS filled_lines, ['bigint', 'double', 'string'][max(t.width) + 1] AS inferred_type,
       ['bigint', 'double', 'string'][max(t.declared) + 1] AS declared_type,
       count(*) FILTER (t.width > t.declared) AS drifted_lines, any_value(d.received_at) AS first_drift_at, any_value(d.text) AS example
FROM typed t LEFT JOIN drifted d ON d.site_code = t.site_code AND d.field_name = t.field_name AND d.nth = 1
GROUP BY t.site_code, t.field_name
