WITH rows AS (SELECT DISTINCT id, order_datetime, customer_document_number, total FROM b2b_order),
countries AS (SELECT DISTINCT document_number, country FROM b2b_customer),
monthly AS (SELECT c.country, CAST(date_trunc('month', r.order_datetime) AS DATE) AS month,
                   CAST(sum(r.total) AS DECIMAL(20,2)) AS revenue
            FROM rows r LEFT JOIN countries c ON r.customer_document_number = c.document_number
            GROUP BY 1, 2)
SELECT country, month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY country ORDER BY month
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(30,2)) AS cumulative_revenue
FROM monthly
