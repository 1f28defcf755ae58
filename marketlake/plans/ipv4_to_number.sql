SELECT host,
       CASE WHEN regexp_full_match(host, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
             AND TRY_CAST(string_split(host, '.')[1] AS BIGINT) <= 255
             AND TRY_CAST(string_split(host, '.')[2] AS BIGINT) <= 255
             AND TRY_CAST(string_split(host, '.')[3] AS BIGINT) <= 255
             AND TRY_CAST(string_split(host, '.')[4] AS BIGINT) <= 255
            THEN TRY_CAST(string_split(host, '.')[1] AS BIGINT) * 16777216
               + TRY_CAST(string_split(host, '.')[2] AS BIGINT) * 65536
               + TRY_CAST(string_split(host, '.')[3] AS BIGINT) * 256
               + TRY_CAST(string_split(host, '.')[4] AS BIGINT) END AS ipnumber,
       lines
FROM (SELECT split_part(line, ' ', 1) AS host, CAST(count(*) AS BIGINT) AS lines
      FROM access_log WHERE line <> '' GROUP BY 1) h
