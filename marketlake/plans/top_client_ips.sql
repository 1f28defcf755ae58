SELECT ipnumber, host, requests, CAST(requests AS DOUBLE) / total AS share
FROM (SELECT ipnumber, min(host) AS host, CAST(count(*) AS BIGINT) AS requests
      FROM @requests GROUP BY ipnumber) p,
     (SELECT count(*) AS total FROM @requests) t
ORDER BY requests DESC, ipnumber
LIMIT 10
