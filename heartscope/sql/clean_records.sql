SELECT * EXCLUDE (site_code) FROM clean
