SELECT * EXCLUDE (site_code) FROM clean
WHERE sex IN ('female', 'male')
  AND cp IN ('typical_angina', 'atypical_angina', 'non_anginal_pain', 'asymptomatic')
  AND age BETWEEN (SELECT min(age) FROM clean) AND (SELECT max(age) FROM clean)
