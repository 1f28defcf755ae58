-- Every access_log line with its combined-format fields and the first reason it is
-- malformed (NULL when well formed); the other reference queries build on it.
SELECT *,
       CASE WHEN NOT layout_ok THEN 'layout'
            WHEN ipnumber IS NULL THEN 'host'
            WHEN date_time IS NULL THEN 'time'
            WHEN len(string_split(request, ' ')) < 2 THEN 'request' END AS reason
FROM (
  SELECT file_name, line, line AS log, layout_ok, host,
         NULLIF(user_text, '-') AS "user",
         CASE WHEN regexp_full_match(host, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
               AND TRY_CAST(string_split(host, '.')[1] AS BIGINT) <= 255
               AND TRY_CAST(string_split(host, '.')[2] AS BIGINT) <= 255
               AND TRY_CAST(string_split(host, '.')[3] AS BIGINT) <= 255
               AND TRY_CAST(string_split(host, '.')[4] AS BIGINT) <= 255
              THEN TRY_CAST(string_split(host, '.')[1] AS BIGINT) * 16777216
                 + TRY_CAST(string_split(host, '.')[2] AS BIGINT) * 65536
                 + TRY_CAST(string_split(host, '.')[3] AS BIGINT) * 256
                 + TRY_CAST(string_split(host, '.')[4] AS BIGINT) END AS ipnumber,
         CASE WHEN regexp_full_match(time_text,
                   '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
              THEN timezone('UTC', try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z')) END AS date_time,
         request,
         string_split(request, ' ')[1] AS method,
         string_split(request, ' ')[2] AS path,
         string_split(request, ' ')[3] AS protocol,
         TRY_CAST(NULLIF(status_text, '-') AS INTEGER) AS status,
         TRY_CAST(NULLIF(bytes_text, '-') AS BIGINT) AS bytes,
         NULLIF(referer_text, '-') AS referer,
         agent_text,
         NULLIF(agent_text, '-') AS agent,
         CASE WHEN contains(agent_text, 'iPad') THEN 'PC Apple iPad'
              WHEN contains(agent_text, 'iPod') THEN 'MOBILE Apple iPod'
              WHEN contains(agent_text, 'iPhone') THEN 'MOBILE Apple iPhone'
              WHEN regexp_matches(agent_text, 'Android.*Mobile') THEN 'MOBILE Generic Smartphone'
              WHEN contains(agent_text, 'Android') THEN 'PC Generic Tablet'
              WHEN contains(agent_text, 'Macintosh') THEN 'PC Apple Mac'
              ELSE 'PC' END AS device_id
  FROM (
    SELECT file_name, line,
           regexp_full_match(line, '(\S+) (\S+) (\S+) \[([^\]]+)\] "((?:[^"\\]|\\.)*)" (\d{3}|-) (\d+|-) "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"') AS layout_ok,
           regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]+)\] "((?:[^"\\]|\\.)*)" (\d{3}|-) (\d+|-) "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"$',
                          ['host', 'ident', 'user_text', 'time_text', 'request', 'status_text',
                           'bytes_text', 'referer_text', 'agent_text']) AS f
    FROM access_log
  ) s, LATERAL (SELECT f.host, f.user_text, f.time_text, f.request, f.status_text,
                       f.bytes_text, f.referer_text, f.agent_text) g
) t
