SELECT r.country, CAST(count(DISTINCT l.ipnumber) AS BIGINT) AS login_ips
FROM (SELECT DISTINCT ipnumber FROM @requests WHERE contains(path, 'login')) l
JOIN ip_range r ON l.ipnumber BETWEEN r.ip_start AND r.ip_end
GROUP BY r.country
