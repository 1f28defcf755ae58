WITH units AS (
  SELECT c.country, l.product_id, CAST(sum(l.q) AS BIGINT) AS units
  FROM (SELECT order_id, product_id, @qty AS q FROM b2b_order_line) l
  JOIN (SELECT DISTINCT id, customer_document_number FROM b2b_order
        WHERE customer_document_number IS NOT NULL) o ON l.order_id = o.id
  JOIN (SELECT DISTINCT document_number, country FROM b2b_customer) c
    ON o.customer_document_number = c.document_number
  WHERE l.q IS NOT NULL AND c.country IS NOT NULL
  GROUP BY c.country, l.product_id)
SELECT * FROM (
  SELECT country, product_id, units,
         CAST(rank() OVER (PARTITION BY country ORDER BY units DESC) AS INTEGER) AS rank
  FROM units) r
WHERE rank <= 10
