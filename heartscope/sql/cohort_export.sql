SELECT * EXCLUDE (site_code, age_band),
       CASE target_binary WHEN 1 THEN 'disease' WHEN 0 THEN 'no disease' END AS target_label, age_band
FROM banded
