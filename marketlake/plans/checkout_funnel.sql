WITH flags AS (
  SELECT CAST(date_time AS DATE) AS day, ipnumber,
         max(CASE WHEN contains(path, 'login') THEN 1 ELSE 0 END) AS l,
         max(CASE WHEN starts_with(path, '/cart') THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN starts_with(path, '/checkout') THEN 1 ELSE 0 END) AS k
  FROM @requests GROUP BY 1, 2)
SELECT day, CAST(sum(l) AS BIGINT) AS login_ips, CAST(sum(c) AS BIGINT) AS cart_ips,
       CAST(sum(k) AS BIGINT) AS checkout_ips,
       CAST(count(*) FILTER (WHERE l = 1 AND c = 1 AND k = 1) AS BIGINT) AS funnel_ips
FROM flags GROUP BY day
