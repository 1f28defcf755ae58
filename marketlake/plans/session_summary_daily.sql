WITH marked AS (
  SELECT ipnumber, date_time,
         CASE WHEN lag(date_time) OVER w IS NULL
                OR epoch(date_time) - epoch(lag(date_time) OVER w) > 1800 THEN 1 ELSE 0 END AS starts
  FROM @requests
  WINDOW w AS (PARTITION BY ipnumber ORDER BY date_time)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ipnumber ORDER BY date_time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked
), sessions AS (
  SELECT min(date_time) AS session_start, max(date_time) AS session_end, count(*) AS requests
  FROM numbered GROUP BY ipnumber, session_no
)
SELECT CAST(session_start AS DATE) AS day, CAST(count(*) AS BIGINT) AS sessions,
       CAST(avg(requests) AS DOUBLE) AS avg_requests,
       CAST(avg(epoch(session_end) - epoch(session_start)) AS DOUBLE) AS avg_duration_seconds,
       CAST(count(*) FILTER (WHERE requests = 1) AS BIGINT) AS single_request_sessions
FROM sessions GROUP BY 1
