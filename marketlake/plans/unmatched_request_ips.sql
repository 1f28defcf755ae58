SELECT p.ipnumber, p.host, p.requests
FROM (SELECT ipnumber, min(host) AS host, CAST(count(*) AS BIGINT) AS requests
      FROM @requests GROUP BY ipnumber) p
WHERE NOT EXISTS (SELECT 1 FROM ip_range r WHERE p.ipnumber BETWEEN r.ip_start AND r.ip_end)
