SELECT file_name, line, CAST(count(*) AS BIGINT) AS occurrences
FROM access_log GROUP BY file_name, line HAVING count(*) >= 2
