WITH occ AS (SELECT ip_start, ip_end, country_abbr, country, count(*) AS n
             FROM ip_range GROUP BY ip_start, ip_end, country_abbr, country),
valid AS (SELECT DISTINCT ip_start, ip_end, country_abbr, country FROM ip_range
          WHERE ip_start <= ip_end),
ordered AS (SELECT *, max(ip_end) OVER (ORDER BY ip_start, ip_end
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM valid),
gaps AS (SELECT reach + 1 AS ip_start, ip_start - 1 AS ip_end FROM ordered
         WHERE reach IS NOT NULL AND ip_start > reach + 1
         UNION ALL
         SELECT 0, coalesce(min(ip_start) - 1, 4294967295) FROM valid
         HAVING coalesce(min(ip_start), 1) > 0
         UNION ALL
         SELECT max(ip_end) + 1, 4294967295 FROM valid HAVING max(ip_end) < 4294967295)
SELECT 'reversed' AS kind, ip_start, ip_end, CAST(n AS BIGINT) AS rows FROM occ
WHERE ip_start > ip_end
UNION ALL
SELECT 'repeat', ip_start, ip_end, CAST(n AS BIGINT) FROM occ WHERE n >= 2
UNION ALL
SELECT 'overlap', b.ip_start, least(a.ip_end, b.ip_end), CAST(2 AS BIGINT)
FROM valid a JOIN valid b
  ON b.ip_start >= a.ip_start AND b.ip_start <= a.ip_end
 AND (a.ip_start < b.ip_start
      OR (a.ip_start = b.ip_start AND (a.ip_end < b.ip_end
          OR (a.ip_end = b.ip_end AND (a.country_abbr < b.country_abbr
              OR (a.country_abbr = b.country_abbr AND a.country < b.country))))))
UNION ALL
SELECT 'gap', ip_start, ip_end, CAST(0 AS BIGINT) FROM gaps
