WITH names AS (
  SELECT * FROM (VALUES ('b2b_customer', 'customer'), ('b2b_company', 'company'),
                        ('b2b_product', 'product'), ('b2b_inventory', 'inventory'),
                        ('b2b_order', 'order'), ('b2b_order_line', 'sales'),
                        ('ip_range', 'ip2geo')) n(source, table_name)
), columns AS (
  SELECT n.table_name, c.column_name, CAST(c.ordinal_position AS INTEGER) AS position,
         CASE WHEN n.table_name = 'sales' AND c.column_name = 'quantity' THEN 'int'
              WHEN c.data_type = 'BIGINT' THEN 'bigint'
              WHEN c.data_type = 'INTEGER' THEN 'int'
              WHEN c.data_type = 'VARCHAR' THEN 'string'
              WHEN c.data_type = 'BOOLEAN' THEN 'boolean'
              WHEN c.data_type = 'DATE' THEN 'date'
              WHEN c.data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
              ELSE lower(c.data_type) END AS data_type,
         (n.table_name = 'product' AND c.column_name = 'description') AS nullable
  FROM information_schema.columns c JOIN names n ON c.table_name = n.source
)
SELECT * FROM columns
UNION ALL
SELECT 'weblogs', column_name, CAST(position AS INTEGER), data_type, nullable
FROM (VALUES ('log', 1, 'string', false), ('host', 2, 'string', false),
             ('ipnumber', 3, 'bigint', false), ('path', 4, 'string', false),
             ('user', 5, 'string', true), ('date_time', 6, 'timestamp', false),
             ('device_id', 7, 'string', false)) w(column_name, position, data_type, nullable)
