WITH per_ip AS (
  SELECT ipnumber, count(*) AS n, max(CASE WHEN contains(path, 'login') THEN 1 ELSE 0 END) AS login
  FROM @requests GROUP BY ipnumber),
located AS (
  SELECT DISTINCT r.country, p.ipnumber, p.n, p.login
  FROM per_ip p JOIN ip_range r ON p.ipnumber BETWEEN r.ip_start AND r.ip_end),
traffic AS (
  SELECT country, count(*) AS visitor_ips, sum(login) AS login_ips, sum(n) AS requests
  FROM located GROUP BY country),
sold AS (
  SELECT c.country, count(DISTINCT o.customer_document_number) AS buyers,
         count(DISTINCT o.id) AS orders, sum(o.total) AS revenue
  FROM (SELECT DISTINCT id, order_datetime, customer_document_number, total FROM b2b_order) o
  JOIN (SELECT DISTINCT document_number, country FROM b2b_customer) c
    ON o.customer_document_number = c.document_number
  WHERE c.country IS NOT NULL
  GROUP BY c.country)
SELECT coalesce(t.country, s.country) AS country,
       CAST(coalesce(t.visitor_ips, 0) AS BIGINT) AS visitor_ips,
       CAST(coalesce(t.login_ips, 0) AS BIGINT) AS login_ips,
       CAST(coalesce(t.requests, 0) AS BIGINT) AS requests,
       CAST(coalesce(s.buyers, 0) AS BIGINT) AS buyers,
       CAST(coalesce(s.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CASE WHEN coalesce(t.visitor_ips, 0) > 0
            THEN coalesce(s.orders, 0) * 1000.0 / t.visitor_ips END AS orders_per_1000_visitors
FROM traffic t FULL OUTER JOIN sold s ON t.country = s.country
