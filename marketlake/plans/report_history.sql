WITH lines AS (
  SELECT device_id, CAST(try_strptime(regexp_extract(file_name, '([0-9]{8})\.log$', 1), '%Y%m%d') AS DATE) AS day
  FROM @requests
), days AS (
  SELECT DISTINCT CAST(try_strptime(regexp_extract(file_name, '([0-9]{8})\.log$', 1), '%Y%m%d') AS DATE) AS date
  FROM access_log
), counts AS (
  SELECT day, device_id, count(*) AS n FROM lines WHERE day IS NOT NULL GROUP BY day, device_id
), snapshots AS (
  SELECT d.date, c.device_id, CAST(sum(c.n) AS BIGINT) AS entries
  FROM days d JOIN counts c ON c.day <= d.date GROUP BY d.date, c.device_id
  QUALIFY row_number() OVER (PARTITION BY d.date ORDER BY sum(c.n) DESC, c.device_id) <= 5
), dates AS (
  SELECT date, lag(date) OVER (ORDER BY date) AS before FROM (SELECT DISTINCT date FROM snapshots)
)
SELECT s.date, s.device_id, s.entries, p.entries AS previous_entries
FROM snapshots s JOIN dates d ON s.date = d.date
LEFT JOIN snapshots p ON p.date = d.before AND p.device_id = s.device_id
