WITH places AS (
  SELECT r.ipnumber, min(i.country) AS country
  FROM (SELECT DISTINCT ipnumber FROM @requests WHERE "user" IS NOT NULL) r
  JOIN ip_range i ON r.ipnumber BETWEEN i.ip_start AND i.ip_end
  GROUP BY r.ipnumber HAVING count(DISTINCT i.country) = 1 AND min(i.country) <> '-'
), visits AS (
  SELECT DISTINCT r."user" AS u, p.country, r.date_time
  FROM @requests r JOIN places p ON r.ipnumber = p.ipnumber WHERE r."user" IS NOT NULL
)
SELECT a.u AS "user", a.country AS country_a, b.country AS country_b,
       CAST(min(abs(epoch(a.date_time) - epoch(b.date_time))) AS BIGINT) AS min_gap_seconds,
       min(least(a.date_time, b.date_time)) AS first_seen
FROM visits a JOIN visits b ON a.u = b.u AND a.country < b.country
WHERE abs(epoch(a.date_time) - epoch(b.date_time)) <= 3600
GROUP BY a.u, a.country, b.country
