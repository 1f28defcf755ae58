SELECT order_id, product_id, quantity, price_per_unit, total
FROM b2b_order_line WHERE quantity IS NOT NULL AND @qty IS NULL
