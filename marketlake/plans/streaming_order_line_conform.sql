SELECT order_id, product_id, @qty AS quantity, price_per_unit, total
FROM b2b_order_line WHERE quantity IS NULL OR @qty IS NOT NULL
