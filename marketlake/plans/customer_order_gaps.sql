SELECT customer_document_number, order_id, order_datetime,
       lag(order_id) OVER w AS previous_order_id,
       CAST(epoch(order_datetime) - epoch(lag(order_datetime) OVER w) AS BIGINT) AS gap_seconds
FROM (SELECT DISTINCT customer_document_number, id AS order_id, order_datetime FROM b2b_order
      WHERE customer_document_number IS NOT NULL) e
WINDOW w AS (PARTITION BY customer_document_number ORDER BY order_datetime, order_id)
