SELECT * FROM b2b_order QUALIFY row_number() OVER (PARTITION BY id ORDER BY
  upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'PENDING' ASC NULLS FIRST, order_datetime DESC NULLS LAST,
  total DESC NULLS LAST, status DESC NULLS LAST, customer_document_number DESC NULLS LAST) = 1
