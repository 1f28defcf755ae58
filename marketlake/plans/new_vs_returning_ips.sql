WITH days AS (SELECT DISTINCT CAST(date_time AS DATE) AS day, ipnumber FROM @requests),
     firsts AS (SELECT ipnumber, min(day) AS first_day FROM days GROUP BY ipnumber)
SELECT day, CAST(count(*) AS BIGINT) AS ips,
       CAST(count(*) FILTER (WHERE day = first_day) AS BIGINT) AS new_ips,
       CAST(count(*) FILTER (WHERE day <> first_day) AS BIGINT) AS returning_ips
FROM days JOIN firsts USING (ipnumber)
GROUP BY day
