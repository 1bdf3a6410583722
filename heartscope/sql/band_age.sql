SELECT record_id, age, age_band FROM banded
