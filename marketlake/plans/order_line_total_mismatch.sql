SELECT order_id, product_id, quantity, price_per_unit, total, expected_total
FROM (SELECT order_id, product_id, quantity, price_per_unit, total,
             CAST(price_per_unit * @qty AS DECIMAL(21,2)) AS expected_total
      FROM b2b_order_line) l
WHERE expected_total IS NULL OR expected_total <> total
