SELECT item_id, invoice_id, appointment_id, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY item_id) AS rn FROM invoice_item
) WHERE rn = 1
