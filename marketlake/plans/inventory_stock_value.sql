SELECT company_cuit, CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       CAST(sum(stock_count) AS BIGINT) AS units,
       CAST(sum(price * stock_count) AS DECIMAL(30,2)) AS stock_value
FROM b2b_inventory GROUP BY company_cuit
