SELECT device_id, CAST(count(*) AS BIGINT) AS entries
FROM @requests GROUP BY device_id
ORDER BY device_id
LIMIT 5
