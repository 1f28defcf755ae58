SELECT relation, CAST(orphan_rows AS BIGINT) AS orphan_rows, CAST(null_rows AS BIGINT) AS null_rows
FROM (
  SELECT 'b2b_order_line.order_id' AS relation,
         count(*) FILTER (WHERE r.order_id IS NOT NULL AND NOT EXISTS
                          (SELECT 1 FROM b2b_order t WHERE t.id = r.order_id)) AS orphan_rows,
         count(*) FILTER (WHERE r.order_id IS NULL) AS null_rows FROM b2b_order_line r
  UNION ALL
  SELECT 'b2b_order_line.product_id',
         count(*) FILTER (WHERE r.product_id IS NOT NULL AND NOT EXISTS
                          (SELECT 1 FROM b2b_product t WHERE t.id = r.product_id)),
         count(*) FILTER (WHERE r.product_id IS NULL) FROM b2b_order_line r
  UNION ALL
  SELECT 'b2b_order.customer_document_number',
         count(*) FILTER (WHERE r.customer_document_number IS NOT NULL AND NOT EXISTS
                          (SELECT 1 FROM b2b_customer t
                           WHERE t.document_number = r.customer_document_number)),
         count(*) FILTER (WHERE r.customer_document_number IS NULL) FROM b2b_order r
  UNION ALL
  SELECT 'b2b_product.supplier_cuit',
         count(*) FILTER (WHERE r.supplier_cuit IS NOT NULL AND NOT EXISTS
                          (SELECT 1 FROM b2b_company t WHERE t.cuit = r.supplier_cuit)),
         count(*) FILTER (WHERE r.supplier_cuit IS NULL) FROM b2b_product r
  UNION ALL
  SELECT 'b2b_inventory.product_id',
         count(*) FILTER (WHERE r.product_id IS NOT NULL AND NOT EXISTS
                          (SELECT 1 FROM b2b_product t WHERE t.id = r.product_id)),
         count(*) FILTER (WHERE r.product_id IS NULL) FROM b2b_inventory r
  UNION ALL
  SELECT 'b2b_inventory.company_cuit',
         count(*) FILTER (WHERE r.company_cuit IS NOT NULL AND NOT EXISTS
                          (SELECT 1 FROM b2b_company t WHERE t.cuit = r.company_cuit)),
         count(*) FILTER (WHERE r.company_cuit IS NULL) FROM b2b_inventory r
) v
