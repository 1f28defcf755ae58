WITH checks AS (
  SELECT 'order_id_unique' AS check_name, 'b2b_order' AS table_name,
         id IS NULL OR count(*) OVER (PARTITION BY id) = 1 AS good FROM b2b_order
  UNION ALL
  SELECT 'order_customer_known', 'b2b_order', customer_document_number IS NULL OR customer_document_number IN
         (SELECT document_number FROM b2b_customer WHERE document_number IS NOT NULL) FROM b2b_order
  UNION ALL
  SELECT 'order_status_valid', 'b2b_order', status IN ('COMPLETED', 'CANCELLED', 'PENDING', 'REFUNDED') FROM b2b_order
  UNION ALL
  SELECT 'line_quantity_positive', 'b2b_order_line',
         regexp_full_match(quantity, '[0-9]+') AND NOT regexp_full_match(quantity, '0+') FROM b2b_order_line
  UNION ALL
  SELECT 'line_price_present', 'b2b_order_line', price_per_unit IS NOT NULL FROM b2b_order_line
  UNION ALL
  SELECT 'stock_not_negative', 'b2b_inventory', stock_count >= 0 FROM b2b_inventory
  UNION ALL
  SELECT 'range_not_reversed', 'ip_range', ip_start <= ip_end FROM ip_range)
SELECT check_name, table_name, count(*) AS checked_rows, count(*) FILTER (WHERE NOT good) AS failed_rows,
       100 * count(*) FILTER (WHERE NOT good) <= count(*) AS passed
FROM checks GROUP BY check_name, table_name
