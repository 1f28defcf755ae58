SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read,
       CAST(rows_read - rows_rejected AS BIGINT) AS rows_loaded,
       CAST(rows_rejected AS BIGINT) AS rows_rejected
FROM (
  SELECT 'b2b_customer' AS table_name, count(*) AS rows_read, 0 AS rows_rejected FROM b2b_customer
  UNION ALL SELECT 'b2b_company', count(*), 0 FROM b2b_company
  UNION ALL SELECT 'b2b_product', count(*), 0 FROM b2b_product
  UNION ALL SELECT 'b2b_inventory', count(*), 0 FROM b2b_inventory
  UNION ALL SELECT 'b2b_order', count(*), 0 FROM b2b_order
  UNION ALL SELECT 'b2b_order_line', count(*),
                   count(*) FILTER (WHERE quantity IS NOT NULL AND @qty IS NULL) FROM b2b_order_line
) v
