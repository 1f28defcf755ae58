SELECT product_id, CAST(count(DISTINCT company_cuit) AS BIGINT) AS sellers,
       min(price) AS min_price, max(price) AS max_price,
       CAST(max(price) - min(price) AS DECIMAL(11,2)) AS spread
FROM b2b_inventory GROUP BY product_id HAVING count(DISTINCT price) >= 2
