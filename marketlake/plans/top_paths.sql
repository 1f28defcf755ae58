SELECT route, requests,
       CAST(row_number() OVER (ORDER BY requests DESC, route) AS INTEGER) AS rank
FROM (SELECT split_part(path, '?', 1) AS route, CAST(count(*) AS BIGINT) AS requests
      FROM @requests GROUP BY 1) r
ORDER BY requests DESC, route
LIMIT 10
