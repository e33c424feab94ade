WITH recorded AS (
  SELECT l.appointment_id, SUM(p.price * COALESCE(l.quantity, 1)) AS price, COUNT(*) AS lines,
         COUNT(*) FILTER (WHERE p.price IS NULL) AS unpriced_lines
  FROM appointment_procedure l LEFT JOIN price_list p ON p.procedure_id = l.procedure_id
  GROUP BY l.appointment_id
), compared AS (
  SELECT it.item_id, it.appointment_id, it.amount, CAST(COALESCE(r.price, 0) AS DECIMAL(38, 2)) AS expected,
         COALESCE(r.lines, 0) AS lines, COALESCE(r.unpriced_lines, 0) AS unpriced_lines
  FROM invoice_item it LEFT JOIN recorded r ON r.appointment_id = it.appointment_id
)
SELECT * FROM compared WHERE amount IS DISTINCT FROM expected OR unpriced_lines > 0
