SELECT table_name, column_name, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'b2b_customer' AS table_name, 'document_number' AS column_name, count(*) FILTER (WHERE document_number IS NULL) AS violations FROM b2b_customer
  UNION ALL SELECT 'b2b_customer', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM b2b_customer
  UNION ALL SELECT 'b2b_customer', 'date_of_birth', count(*) FILTER (WHERE date_of_birth IS NULL) FROM b2b_customer
  UNION ALL SELECT 'b2b_customer', 'address', count(*) FILTER (WHERE address IS NULL) FROM b2b_customer
  UNION ALL SELECT 'b2b_customer', 'country', count(*) FILTER (WHERE country IS NULL) FROM b2b_customer
  UNION ALL SELECT 'b2b_company', 'cuit', count(*) FILTER (WHERE cuit IS NULL) FROM b2b_company
  UNION ALL SELECT 'b2b_company', 'name', count(*) FILTER (WHERE name IS NULL) FROM b2b_company
  UNION ALL SELECT 'b2b_company', 'is_supplier', count(*) FILTER (WHERE is_supplier IS NULL) FROM b2b_company
  UNION ALL SELECT 'b2b_product', 'id', count(*) FILTER (WHERE id IS NULL) FROM b2b_product
  UNION ALL SELECT 'b2b_product', 'name', count(*) FILTER (WHERE name IS NULL) FROM b2b_product
  UNION ALL SELECT 'b2b_product', 'supplier_cuit', count(*) FILTER (WHERE supplier_cuit IS NULL) FROM b2b_product
  UNION ALL SELECT 'b2b_product', 'default_price', count(*) FILTER (WHERE default_price IS NULL) FROM b2b_product
  UNION ALL SELECT 'b2b_inventory', 'company_cuit', count(*) FILTER (WHERE company_cuit IS NULL) FROM b2b_inventory
  UNION ALL SELECT 'b2b_inventory', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM b2b_inventory
  UNION ALL SELECT 'b2b_inventory', 'price', count(*) FILTER (WHERE price IS NULL) FROM b2b_inventory
  UNION ALL SELECT 'b2b_inventory', 'stock_count', count(*) FILTER (WHERE stock_count IS NULL) FROM b2b_inventory
  UNION ALL SELECT 'b2b_order', 'id', count(*) FILTER (WHERE id IS NULL) FROM b2b_order
  UNION ALL SELECT 'b2b_order', 'order_datetime', count(*) FILTER (WHERE order_datetime IS NULL) FROM b2b_order
  UNION ALL SELECT 'b2b_order', 'customer_document_number', count(*) FILTER (WHERE customer_document_number IS NULL) FROM b2b_order
  UNION ALL SELECT 'b2b_order', 'total', count(*) FILTER (WHERE total IS NULL) FROM b2b_order
  UNION ALL SELECT 'b2b_order', 'status', count(*) FILTER (WHERE status IS NULL) FROM b2b_order
  UNION ALL SELECT 'b2b_order_line', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM b2b_order_line
  UNION ALL SELECT 'b2b_order_line', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM b2b_order_line
  UNION ALL SELECT 'b2b_order_line', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM b2b_order_line
  UNION ALL SELECT 'b2b_order_line', 'price_per_unit', count(*) FILTER (WHERE price_per_unit IS NULL) FROM b2b_order_line
  UNION ALL SELECT 'b2b_order_line', 'total', count(*) FILTER (WHERE total IS NULL) FROM b2b_order_line
  UNION ALL SELECT 'ip_range', 'ip_start', count(*) FILTER (WHERE ip_start IS NULL) FROM ip_range
  UNION ALL SELECT 'ip_range', 'ip_end', count(*) FILTER (WHERE ip_end IS NULL) FROM ip_range
  UNION ALL SELECT 'ip_range', 'country_abbr', count(*) FILTER (WHERE country_abbr IS NULL) FROM ip_range
  UNION ALL SELECT 'ip_range', 'country', count(*) FILTER (WHERE country IS NULL) FROM ip_range
) v
