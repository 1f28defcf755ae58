WITH invoices AS (
  SELECT CAST(date_trunc('month', order_datetime) AS DATE) AS month, customer_document_number,
         count(*) AS orders, CAST(sum(total) AS DECIMAL(20, 2)) AS total
  FROM @current_orders
  WHERE upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'COMPLETED' AND customer_document_number IS NOT NULL
  GROUP BY ALL)
SELECT row_number() OVER (ORDER BY month NULLS FIRST, customer_document_number) AS invoice_number,
       month, customer_document_number, full_name, address, country, orders, total
FROM invoices LEFT JOIN @customer_history h
  ON document_number = customer_document_number AND valid_from < month + INTERVAL 1 MONTH
 AND (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH)
