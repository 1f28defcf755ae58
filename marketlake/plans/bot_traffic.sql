SELECT CAST(date_time AS DATE) AS day,
       CAST(count(*) FILTER (WHERE agent IS NOT NULL AND auto) AS BIGINT) AS automated,
       CAST(count(*) FILTER (WHERE agent IS NOT NULL AND NOT auto) AS BIGINT) AS browser,
       CAST(count(*) FILTER (WHERE agent IS NULL) AS BIGINT) AS no_agent
FROM (SELECT *, (contains(lower(agent), 'bot') OR contains(lower(agent), 'crawl')
                 OR contains(lower(agent), 'spider') OR starts_with(lower(agent), 'curl/')) AS auto
      FROM @requests) r
GROUP BY 1
