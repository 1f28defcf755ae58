WITH per AS (SELECT customer_document_number AS document_number, count(DISTINCT id) AS n
             FROM b2b_order WHERE customer_document_number IS NOT NULL GROUP BY 1),
joined AS (SELECT p.*, c.country FROM per p
           JOIN (SELECT DISTINCT document_number, country FROM b2b_customer) c USING (document_number))
SELECT country, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS rate
FROM joined GROUP BY country
