SELECT l.product_id, p.name, CAST(count(DISTINCT o.customer_document_number) AS BIGINT) AS buyers
FROM b2b_order_line l
JOIN b2b_order o ON l.order_id = o.id
JOIN (SELECT id, min(name) AS name FROM b2b_product GROUP BY id) p ON p.id = l.product_id
WHERE o.order_datetime >= TIMESTAMP '2022-05-01' AND o.order_datetime < TIMESTAMP '2022-08-01'
  AND o.customer_document_number IS NOT NULL
GROUP BY l.product_id, p.name
ORDER BY buyers DESC, l.product_id
LIMIT 5
