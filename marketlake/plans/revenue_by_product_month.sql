SELECT l.product_id, o.month, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(l.q), 0) AS BIGINT) AS units, CAST(sum(l.total) AS DECIMAL(20,2)) AS revenue
FROM (SELECT order_id, product_id, total, @qty AS q FROM b2b_order_line) l
JOIN (SELECT DISTINCT id, CAST(date_trunc('month', order_datetime) AS DATE) AS month
      FROM b2b_order) o ON l.order_id = o.id
GROUP BY l.product_id, o.month
