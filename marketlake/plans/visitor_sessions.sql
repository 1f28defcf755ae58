WITH marked AS (
  SELECT ipnumber, date_time, path,
         CASE WHEN lag(date_time) OVER w IS NULL
                OR epoch(date_time) - epoch(lag(date_time) OVER w) > 1800 THEN 1 ELSE 0 END AS starts
  FROM @requests
  WINDOW w AS (PARTITION BY ipnumber ORDER BY date_time)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ipnumber ORDER BY date_time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked
)
SELECT ipnumber, min(date_time) AS session_start, max(date_time) AS session_end,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE contains(path, 'login')) AS BIGINT) AS logins
FROM numbered GROUP BY ipnumber, session_no
