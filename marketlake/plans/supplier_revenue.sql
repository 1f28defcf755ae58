SELECT p.supplier_cuit, (SELECT min(name) FROM b2b_company c WHERE c.cuit = p.supplier_cuit)
         AS supplier_name,
       CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(l.q), 0) AS BIGINT) AS units,
       CAST(sum(l.total) AS DECIMAL(20,2)) AS revenue
FROM (SELECT product_id, total, @qty AS q FROM b2b_order_line) l
JOIN (SELECT DISTINCT id, supplier_cuit FROM b2b_product) p ON l.product_id = p.id
GROUP BY p.supplier_cuit
