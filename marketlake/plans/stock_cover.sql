WITH recent AS (SELECT DISTINCT id, order_datetime FROM b2b_order
                WHERE order_datetime >= TIMESTAMP '2022-08-01 00:00:00' - INTERVAL 30 DAY
                  AND order_datetime < TIMESTAMP '2022-08-01 00:00:00'),
sold AS (SELECT l.product_id, sum(l.q) AS sold
         FROM (SELECT order_id, product_id, @qty AS q FROM b2b_order_line) l
         JOIN recent r ON l.order_id = r.id GROUP BY l.product_id),
stock AS (SELECT product_id, CAST(sum(stock_count) AS BIGINT) AS stock
          FROM b2b_inventory GROUP BY product_id)
SELECT s.product_id, s.stock, CAST(coalesce(d.sold, 0) AS BIGINT) AS sold_30d,
       CASE WHEN coalesce(d.sold, 0) > 0
            THEN CAST(s.stock AS DOUBLE) / (CAST(d.sold AS DOUBLE) / 30.0) END AS cover_days
FROM stock s LEFT JOIN sold d USING (product_id)
