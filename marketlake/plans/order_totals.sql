SELECT order_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(total) AS DECIMAL(20,2)) AS total
FROM b2b_order_line GROUP BY order_id
