SELECT document_number, min(full_name) AS full_name, min(country) AS country
FROM b2b_customer c
WHERE NOT EXISTS (SELECT 1 FROM b2b_order o WHERE o.customer_document_number = c.document_number)
GROUP BY document_number
