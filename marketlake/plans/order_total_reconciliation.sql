WITH sums AS (SELECT order_id, CAST(sum(total) AS DECIMAL(20,2)) AS lines_total
              FROM b2b_order_line GROUP BY order_id),
headers AS (SELECT DISTINCT id AS order_id, total AS header_total FROM b2b_order)
SELECT coalesce(h.order_id, s.order_id) AS order_id, h.header_total, s.lines_total
FROM headers h FULL OUTER JOIN sums s ON h.order_id = s.order_id
WHERE h.header_total IS NULL OR s.lines_total IS NULL OR h.header_total <> s.lines_total
