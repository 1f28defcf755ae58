SELECT i.product_id, i.company_cuit, i.price, p.default_price,
       CASE WHEN p.default_price <> 0
            THEN CAST(i.price AS DOUBLE) / CAST(p.default_price AS DOUBLE) - 1 END AS markup
FROM b2b_inventory i
JOIN (SELECT DISTINCT id, default_price FROM b2b_product) p ON i.product_id = p.id
