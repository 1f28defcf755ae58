WITH per AS (SELECT CAST(date_time AS DATE) AS day, ipnumber, count(*) AS n
             FROM @requests GROUP BY 1, 2),
located AS (SELECT DISTINCT per.day, per.ipnumber, per.n, r.country
            FROM per LEFT JOIN ip_range r ON per.ipnumber BETWEEN r.ip_start AND r.ip_end)
SELECT day, country, CAST(sum(n) AS BIGINT) AS requests,
       CAST(count(DISTINCT ipnumber) AS BIGINT) AS distinct_ips
FROM located GROUP BY day, country
