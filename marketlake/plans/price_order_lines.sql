WITH prices AS (SELECT product_id, CASE WHEN min(price) = max(price) THEN min(price) END AS unit_price
                FROM b2b_inventory GROUP BY product_id),
q AS (SELECT l.order_id, l.product_id,
             CASE WHEN regexp_full_match(regexp_replace(l.quantity, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                  THEN TRY_CAST(regexp_replace(l.quantity, '^\s+|\s+$', '', 'g') AS INTEGER) END AS quantity
      FROM b2b_order_line l)
SELECT q.order_id, q.product_id, q.quantity, p.unit_price,
       CAST(p.unit_price * q.quantity AS DECIMAL(21,2)) AS line_total
FROM q LEFT JOIN prices p ON q.product_id = p.product_id
