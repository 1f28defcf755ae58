WITH bought AS (
  SELECT DISTINCT o.customer_document_number AS customer, l.product_id
  FROM b2b_order_line l JOIN b2b_order o ON l.order_id = o.id
  WHERE o.customer_document_number IS NOT NULL
), buyers AS (
  SELECT product_id, count(*) AS n FROM bought GROUP BY product_id
), alike AS (
  SELECT p.product_id, p.other, CAST(round(p.n / sqrt(a.n * b.n), 9) AS DECIMAL(20,9)) AS similarity
  FROM (SELECT x.product_id, y.product_id AS other, count(*) AS n
        FROM bought x JOIN bought y ON x.customer = y.customer AND x.product_id <> y.product_id
        GROUP BY x.product_id, y.product_id) p
  JOIN buyers a ON a.product_id = p.product_id JOIN buyers b ON b.product_id = p.other
), scores AS (
  SELECT b.customer, s.other AS product_id, sum(s.similarity) AS score
  FROM bought b JOIN alike s ON b.product_id = s.product_id
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer = b.customer AND o.product_id = s.other)
  GROUP BY b.customer, s.other HAVING sum(s.similarity) > 0
)
SELECT customer AS customer_document_number,
       CAST(row_number() OVER (PARTITION BY customer ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, CAST(score AS DECIMAL(20,9)) AS score
FROM scores
QUALIFY row_number() OVER (PARTITION BY customer ORDER BY score DESC, product_id) <= 5
