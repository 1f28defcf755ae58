SELECT id AS product_id, min(name) AS name, max(default_price) AS default_price
FROM b2b_product p
WHERE NOT EXISTS (SELECT 1 FROM b2b_order_line l WHERE l.product_id = p.id)
GROUP BY id
