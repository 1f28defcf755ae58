WITH visits AS (
  SELECT ipnumber, date_time,
         array_to_string(string_split(split_part(path, '?', 1), '/')[1:2], '/') AS section
  FROM @requests
), moves AS (
  SELECT ipnumber, date_time, section, lag(section) OVER w AS before, lead(section) OVER w AS after,
         coalesce(epoch(date_time) - epoch(lag(date_time) OVER w) > 1800, true) AS starts,
         coalesce(epoch(lead(date_time) OVER w) - epoch(date_time) > 1800, true) AS ends
  FROM visits WINDOW w AS (PARTITION BY ipnumber ORDER BY date_time, section)
), steps AS (
  SELECT ipnumber, CASE WHEN NOT starts THEN before END AS from_section, section AS to_section FROM moves
  UNION ALL
  SELECT ipnumber, section, NULL FROM moves WHERE ends
)
SELECT from_section, to_section, CAST(count(*) AS BIGINT) AS steps,
       CAST(count(DISTINCT ipnumber) AS BIGINT) AS visitors
FROM steps GROUP BY from_section, to_section
