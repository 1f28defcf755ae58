WITH normal AS (
  SELECT document_number,
         regexp_replace(regexp_replace(full_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS full_name,
         CASE WHEN date_of_birth <> DATE '1900-01-01' THEN date_of_birth END AS born,
         regexp_replace(regexp_replace(address, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS address,
         nullif(regexp_replace(regexp_replace(country, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS country
  FROM b2b_customer
), buyers AS (
  SELECT document_number, country FROM (SELECT *, count(*) AS copies FROM normal GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY document_number ORDER BY copies DESC,
    (full_name IS NULL)::INT + (born IS NULL)::INT + (address IS NULL)::INT + (country IS NULL)::INT,
    address DESC NULLS LAST, full_name DESC NULLS LAST, country DESC NULLS LAST, born DESC NULLS LAST) = 1
), sold AS (
  SELECT l.order_id, b.country, l.product_id, CAST(date_trunc('month', o.order_datetime) AS DATE) AS month,
         upper(regexp_replace(o.status, '^\s+|\s+$', '', 'g')) AS status, @qty AS qty, l.total
  FROM b2b_order_line l JOIN @current_orders o ON l.order_id = o.id
  LEFT JOIN buyers b ON o.customer_document_number = b.document_number
)
SELECT concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(product_id) = 0 THEN 'product_id' END,
                 CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(status) = 0 THEN 'status' END) AS grouped_by,
       country, product_id, month, status, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(qty), 0) AS BIGINT) AS units, CAST(sum(total) AS DECIMAL(20, 2)) AS revenue
FROM sold GROUP BY CUBE (country, product_id, month, status) HAVING count(DISTINCT order_id) >= 10
