WITH per AS (SELECT ipnumber, device_id, count(*) AS n FROM @requests GROUP BY 1, 2),
located AS (SELECT DISTINCT per.ipnumber, per.device_id, per.n, r.country
            FROM per LEFT JOIN ip_range r ON per.ipnumber BETWEEN r.ip_start AND r.ip_end),
counts AS (SELECT country, device_id, CAST(sum(n) AS BIGINT) AS requests
           FROM located GROUP BY country, device_id)
SELECT country, device_id, requests,
       CAST(requests AS DOUBLE) / sum(requests) OVER (PARTITION BY country) AS share
FROM counts
