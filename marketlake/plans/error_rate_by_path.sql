SELECT route, requests, errors, CAST(errors AS DOUBLE) / requests AS error_rate
FROM (SELECT split_part(path, '?', 1) AS route, CAST(count(*) AS BIGINT) AS requests,
             CAST(count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS BIGINT) AS errors
      FROM @requests GROUP BY 1) r
