SELECT 'order' AS table_name,
       concat_ws(',', CAST(id AS VARCHAR), coalesce(strftime(order_datetime, '%Y-%m-%d %H:%M:%S'), ''),
                 coalesce(CAST(customer_document_number AS VARCHAR), ''),
                 coalesce(CAST(total AS VARCHAR), ''),
                 CASE WHEN status IS NULL THEN ''
                      WHEN status = '' OR regexp_matches(status, '[,"\r\n]')
                      THEN '"' || replace(status, '"', '""') || '"' ELSE status END) AS csv_line
FROM b2b_order
UNION ALL
SELECT 'sales',
       concat_ws(',', coalesce(CAST(order_id AS VARCHAR), ''), coalesce(CAST(product_id AS VARCHAR), ''),
                 CASE WHEN quantity IS NULL THEN ''
                      WHEN quantity = '' OR regexp_matches(quantity, '[,"\r\n]')
                      THEN '"' || replace(quantity, '"', '""') || '"' ELSE quantity END,
                 coalesce(CAST(price_per_unit AS VARCHAR), ''), coalesce(CAST(total AS VARCHAR), ''))
FROM b2b_order_line
