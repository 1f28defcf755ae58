SELECT o.id, o.order_datetime, o.customer_document_number, h.full_name, h.address, h.country
FROM (SELECT DISTINCT id, order_datetime, customer_document_number FROM b2b_order) o
LEFT JOIN @customer_history h
  ON h.document_number = o.customer_document_number AND h.valid_from <= o.order_datetime
 AND (h.valid_to IS NULL OR o.order_datetime < h.valid_to)
