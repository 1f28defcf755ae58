WITH valid AS (SELECT DISTINCT ip_start, ip_end, country_abbr, country FROM ip_range
               WHERE ip_start <= ip_end),
o AS (SELECT *, max(ip_end) OVER (PARTITION BY country_abbr, country ORDER BY ip_start, ip_end
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM valid),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR ip_start > reach + 1 THEN 1 ELSE 0 END)
                OVER (PARTITION BY country_abbr, country ORDER BY ip_start, ip_end
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM o)
SELECT country_abbr, country, min(ip_start) AS ip_start, max(ip_end) AS ip_end,
       CAST(count(*) AS BIGINT) AS ranges
FROM g GROUP BY country_abbr, country, grp
