WITH sessions AS @visitor_sessions,
days AS (
  SELECT unnest(generate_series(min(date_trunc('day', session_start)), max(date_trunc('day', session_start)),
                                INTERVAL 1 DAY)) AS moment FROM sessions
), moments AS (SELECT moment FROM days UNION SELECT session_start FROM sessions),
levels AS (
  SELECT moment, count(session_start) AS open
  FROM moments LEFT JOIN sessions ON moment BETWEEN session_start AND session_end GROUP BY moment
), ranked AS (SELECT *, max(open) OVER (PARTITION BY CAST(moment AS DATE)) AS peak FROM levels)
SELECT CAST(moment AS DATE) AS day, CAST(max(peak) AS BIGINT) AS peak_sessions,
       min(moment) FILTER (WHERE open = peak AND peak > 0) AS peak_at
FROM ranked GROUP BY 1
