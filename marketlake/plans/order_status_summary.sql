SELECT CAST(date_trunc('month', order_datetime) AS DATE) AS month,
       upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status,
       CAST(count(DISTINCT id) AS BIGINT) AS orders
FROM b2b_order GROUP BY 1, 2
