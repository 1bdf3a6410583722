SELECT record_id, target_binary,
       CAST((row_number() OVER (ORDER BY target_binary, md5('42:' || CAST(record_id AS VARCHAR)), record_id) - 1) % 10 + 1
            AS INTEGER) AS fold
FROM clean WHERE target_binary IS NOT NULL
