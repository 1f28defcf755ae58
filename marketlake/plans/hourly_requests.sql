SELECT date_trunc('hour', date_time) AS hour, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT ipnumber) AS BIGINT) AS distinct_ips
FROM @requests GROUP BY 1
