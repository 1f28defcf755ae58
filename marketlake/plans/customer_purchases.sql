SELECT c.document_number, c.country, l.product_id, CAST(sum(l.q) AS BIGINT) AS quantity
FROM (SELECT order_id, product_id, @qty AS q FROM b2b_order_line) l
JOIN (SELECT DISTINCT id, customer_document_number FROM b2b_order
      WHERE customer_document_number IS NOT NULL) o ON l.order_id = o.id
JOIN (SELECT DISTINCT document_number, country FROM b2b_customer) c
  ON o.customer_document_number = c.document_number
WHERE l.q IS NOT NULL
GROUP BY c.document_number, c.country, l.product_id
