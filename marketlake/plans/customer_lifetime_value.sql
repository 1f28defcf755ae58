SELECT customer_document_number, CAST(count(DISTINCT id) AS BIGINT) AS orders,
       CAST(sum(total) AS DECIMAL(20,2)) AS revenue,
       min(order_datetime) AS first_order, max(order_datetime) AS last_order
FROM (SELECT DISTINCT id, order_datetime, customer_document_number, total FROM b2b_order
      WHERE customer_document_number IS NOT NULL) r
GROUP BY customer_document_number
