WITH landed AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS copy FROM intake_lines) WHERE copy = 1),
compared AS (
  SELECT *, row_number() OVER w AS nth, [age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, num] AS texts,
         lag([age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, num]) OVER w AS before
  FROM landed WINDOW w AS (PARTITION BY record_id ORDER BY received_at, source_file, line_no)
),
marked AS (
  SELECT *, CASE WHEN nth = 1 THEN CAST([] AS VARCHAR[]) ELSE
    [f FOR f, i IN ['age', 'sex', 'cp', 'trestbps', 'chol', 'fbs', 'restecg', 'thalach', 'exang', 'oldpeak', 'slope', 'ca', 'thal', 'num']
     IF texts[i] IS DISTINCT FROM before[i]] END AS changed_fields
  FROM compared
),
numbered AS (
  SELECT *, count(*) FILTER (nth = 1 OR len(changed_fields) > 0) OVER (PARTITION BY record_id ORDER BY nth) AS version FROM marked
),
versions AS (
  SELECT *, count(*) OVER (PARTITION BY record_id, version) AS lines,
         row_number() OVER (PARTITION BY record_id, version ORDER BY nth) AS place
  FROM numbered
)
SELECT record_id, CAST(version AS INTEGER) AS version, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY record_id ORDER BY version) AS valid_to, changed_fields, lines,
       age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, num
FROM versions WHERE place = 1
