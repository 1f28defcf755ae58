WITH rows AS (SELECT DISTINCT id, order_datetime, total,
                     CAST(date_trunc('month', order_datetime) AS DATE) AS month
              FROM b2b_order),
span AS (SELECT min(month) AS first_month, max(month) AS last_month FROM rows),
run_months AS (SELECT CAST(r AS DATE) AS run_month
               FROM span, generate_series(CAST(first_month AS TIMESTAMP),
                                          CAST(last_month AS TIMESTAMP), INTERVAL 1 MONTH) g(r)),
spine AS (SELECT run_month, CAST(run_month - INTERVAL (k) MONTH AS DATE) AS month
          FROM run_months, range(12) t(k)),
per AS (SELECT s.run_month, s.month, count(DISTINCT r.id) AS orders, sum(r.total) AS total
        FROM spine s JOIN rows r ON r.month = s.month
        GROUP BY s.run_month, s.month)
SELECT last_day(s.run_month) AS run_date, s.month,
       CAST(coalesce(p.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(p.total, 0) AS DECIMAL(20,2)) AS total
FROM spine s LEFT JOIN per p ON s.run_month = p.run_month AND s.month = p.month
