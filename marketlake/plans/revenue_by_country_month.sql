WITH rows AS (SELECT DISTINCT id, order_datetime, customer_document_number, total FROM b2b_order),
countries AS (SELECT DISTINCT document_number, country FROM b2b_customer)
SELECT c.country, CAST(date_trunc('month', r.order_datetime) AS DATE) AS month,
       CAST(count(DISTINCT r.id) AS BIGINT) AS orders,
       CAST(sum(r.total) AS DECIMAL(20,2)) AS revenue
FROM rows r LEFT JOIN countries c ON r.customer_document_number = c.document_number
GROUP BY 1, 2
