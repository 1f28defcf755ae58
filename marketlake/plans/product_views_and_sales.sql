WITH views AS (
  SELECT TRY_CAST(substr(split_part(path, '?', 1), 10) AS BIGINT) AS product_id,
         CAST(date_trunc('month', date_time) AS DATE) AS month, ipnumber
  FROM @requests WHERE regexp_full_match(split_part(path, '?', 1), '/product/[0-9]+')
), viewed AS (
  SELECT product_id, month, count(*) AS views, count(DISTINCT ipnumber) AS visitors
  FROM views WHERE product_id IS NOT NULL GROUP BY product_id, month
), sold AS (
  SELECT l.product_id, o.month, coalesce(sum(l.q), 0) AS units
  FROM (SELECT order_id, product_id, @qty AS q FROM b2b_order_line) l
  JOIN (SELECT DISTINCT id, CAST(date_trunc('month', order_datetime) AS DATE) AS month
        FROM b2b_order) o ON l.order_id = o.id
  WHERE o.month IN (SELECT month FROM viewed)
  GROUP BY l.product_id, o.month
)
SELECT product_id, month, CAST(coalesce(views, 0) AS BIGINT) AS views,
       CAST(coalesce(visitors, 0) AS BIGINT) AS visitors, CAST(coalesce(units, 0) AS BIGINT) AS units,
       CAST(coalesce(units, 0) AS DOUBLE) / views AS units_per_view
FROM viewed FULL JOIN sold USING (product_id, month)
