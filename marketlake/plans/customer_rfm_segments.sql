WITH rows AS (SELECT DISTINCT id, order_datetime, customer_document_number, total FROM b2b_order
              WHERE customer_document_number IS NOT NULL
                AND order_datetime < TIMESTAMP '2022-08-01 00:00:00'),
rfm AS (SELECT customer_document_number,
               CAST(floor((epoch(TIMESTAMP '2022-08-01 00:00:00') - epoch(max(order_datetime)))
                          / 86400) AS INTEGER) AS recency_days,
               CAST(count(DISTINCT id) AS BIGINT) AS frequency,
               CAST(sum(total) AS DECIMAL(20,2)) AS monetary
        FROM rows GROUP BY customer_document_number),
n AS (SELECT count(*) AS n FROM rfm)
SELECT customer_document_number, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n.n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n.n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n.n) AS INTEGER) AS m_score
FROM rfm, n
