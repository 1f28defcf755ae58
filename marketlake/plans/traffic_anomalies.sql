WITH counted AS (SELECT date_trunc('hour', date_time) AS hour, count(*) AS n FROM @requests GROUP BY 1),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM counted),
filled AS (SELECT hour, coalesce(n, 0) AS requests, dayofweek(hour) * 24 + hour(hour) AS slot
           FROM hours LEFT JOIN counted USING (hour)),
centre AS (SELECT slot, CAST(median(requests) AS DOUBLE) AS expected FROM filled GROUP BY slot),
width AS (SELECT slot, expected, CAST(median(abs(requests - expected)) AS DOUBLE) AS spread
          FROM filled JOIN centre USING (slot) GROUP BY slot, expected)
SELECT hour, CAST(requests AS BIGINT) AS requests, expected, spread,
       CASE WHEN requests - expected > 4 * greatest(spread, 1, sqrt(expected)) THEN 'high'
            WHEN expected - requests > 4 * greatest(spread, 1, sqrt(expected)) THEN 'low'
            ELSE 'normal' END AS verdict
FROM filled JOIN width USING (slot)
