SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE date_time < day_start) AS BIGINT) AS late_lines,
       CAST(max(epoch(day_start) - epoch(date_time)) FILTER (WHERE date_time < day_start) AS BIGINT)
         AS max_lateness_seconds
FROM (SELECT *, CAST(strptime(regexp_extract(file_name, 'access_log_([0-9]{8})', 1), '%Y%m%d')
                     AS TIMESTAMP) AS day_start
      FROM @requests) r
GROUP BY file_name
