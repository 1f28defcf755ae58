WITH k AS (
  SELECT 'b2b_customer' AS table_name, document_number AS key_value, count(*) AS occurrences,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM b2b_customer d
                                WHERE d.document_number = c.document_number)) AS distinct_rows
  FROM b2b_customer c GROUP BY document_number HAVING count(*) >= 2
  UNION ALL
  SELECT 'b2b_company', cuit, count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM b2b_company d WHERE d.cuit = c.cuit))
  FROM b2b_company c GROUP BY cuit HAVING count(*) >= 2
  UNION ALL
  SELECT 'b2b_product', id, count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM b2b_product d WHERE d.id = c.id))
  FROM b2b_product c GROUP BY id HAVING count(*) >= 2
  UNION ALL
  SELECT 'b2b_order', id, count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM b2b_order d WHERE d.id = c.id))
  FROM b2b_order c GROUP BY id HAVING count(*) >= 2)
SELECT table_name, CAST(key_value AS BIGINT) AS key_value, CAST(occurrences AS BIGINT) AS occurrences,
       CAST(distinct_rows AS BIGINT) AS distinct_rows
FROM k
