WITH joined AS (
  SELECT c.country, l.product_id, l.q, l.total
  FROM (SELECT order_id, product_id, total, @qty AS q FROM b2b_order_line) l
  JOIN (SELECT DISTINCT id, customer_document_number FROM b2b_order
        WHERE customer_document_number IS NOT NULL) o ON l.order_id = o.id
  JOIN (SELECT DISTINCT document_number, country FROM b2b_customer) c
    ON o.customer_document_number = c.document_number)
SELECT CASE grouping(country, product_id) WHEN 0 THEN 'country_product' WHEN 1 THEN 'country'
            ELSE 'total' END AS level,
       country, product_id, CAST(coalesce(sum(q), 0) AS BIGINT) AS units,
       CAST(sum(total) AS DECIMAL(20,2)) AS revenue
FROM joined GROUP BY ROLLUP (country, product_id)
