WITH names AS (SELECT DISTINCT country AS name FROM ip_range WHERE country <> '-'),
vals AS (SELECT country, CAST(count(DISTINCT document_number) AS BIGINT) AS customers
         FROM b2b_customer GROUP BY country)
SELECT v.country, v.customers,
       (SELECT min(n.name) FROM names n
        WHERE lower(n.name) = lower(regexp_replace(v.country, '^\s+|\s+$', '', 'g'))) AS suggestion
FROM vals v
WHERE v.country IS NULL OR NOT EXISTS (SELECT 1 FROM names n WHERE n.name = v.country)
