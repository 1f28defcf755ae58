SELECT r.reason, CAST(count(p.reason) AS BIGINT) AS lines
FROM (VALUES ('layout'), ('host'), ('time'), ('request')) r(reason)
LEFT JOIN @parsed p ON p.reason = r.reason
GROUP BY r.reason
