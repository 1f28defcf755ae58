WITH ranked AS (
  SELECT id, order_datetime, customer_document_number, total, status,
         row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
           upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) <> 'PENDING' DESC NULLS LAST,
           order_datetime DESC NULLS LAST, total DESC NULLS LAST, status DESC NULLS LAST,
           customer_document_number DESC NULLS LAST) AS pos
  FROM b2b_order_export),
sides AS (
  SELECT id, order_datetime, customer_document_number, total, status, 1 AS l, 0 AS r FROM b2b_order
  UNION ALL
  SELECT id, order_datetime, customer_document_number, total, status, 0, 1 FROM ranked WHERE pos = 1),
counted AS (
  SELECT *, sum(left_rows) OVER (PARTITION BY id) AS id_left, sum(right_rows) OVER (PARTITION BY id) AS id_right
  FROM (SELECT id, order_datetime, customer_document_number, total, status,
               sum(l)::BIGINT AS left_rows, sum(r)::BIGINT AS right_rows FROM sides GROUP BY ALL))
SELECT id, order_datetime, customer_document_number, total, status, left_rows, right_rows,
       CASE WHEN id_left = 0 THEN 'added' WHEN id_right = 0 THEN 'removed' ELSE 'changed' END AS change
FROM counted WHERE left_rows <> right_rows
