WITH active AS (SELECT DISTINCT customer_document_number,
                       CAST(date_trunc('month', order_datetime) AS DATE) AS month
                FROM b2b_order WHERE customer_document_number IS NOT NULL),
cohorts AS (SELECT customer_document_number, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_month,
       CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS customers, CAST(s.cohort_size AS BIGINT) AS cohort_size
FROM active a JOIN cohorts c USING (customer_document_number) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, a.month, s.cohort_size
