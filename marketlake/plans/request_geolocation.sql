SELECT DISTINCT p.ipnumber, r.country_abbr, r.country, p.requests
FROM (SELECT ipnumber, CAST(count(*) AS BIGINT) AS requests FROM @requests GROUP BY ipnumber) p
JOIN ip_range r ON p.ipnumber BETWEEN r.ip_start AND r.ip_end
