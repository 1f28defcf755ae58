WITH top AS (
  SELECT r.country
  FROM (SELECT DISTINCT ipnumber FROM @requests WHERE contains(path, 'login')) l
  JOIN ip_range r ON l.ipnumber BETWEEN r.ip_start AND r.ip_end
  GROUP BY r.country ORDER BY count(DISTINCT l.ipnumber) DESC, r.country LIMIT 1),
per AS (
  SELECT c.document_number, l.product_id, c.country, CAST(sum(l.q) AS BIGINT) AS quantity
  FROM (SELECT order_id, product_id, @qty AS q FROM b2b_order_line) l
  JOIN (SELECT DISTINCT id, customer_document_number FROM b2b_order) o ON l.order_id = o.id
  JOIN (SELECT DISTINCT document_number, country FROM b2b_customer) c
    ON o.customer_document_number = c.document_number
  JOIN top t ON c.country = t.country
  WHERE l.q IS NOT NULL AND l.product_id IN (SELECT id FROM b2b_product)
  GROUP BY c.document_number, l.product_id, c.country)
SELECT (SELECT min(name) FROM b2b_product p WHERE p.id = per.product_id) AS name,
       quantity, country
FROM per
ORDER BY quantity DESC, product_id, document_number
LIMIT 5
