WITH inv AS (
  SELECT invoice_id, insurer_id, CAST(date_trunc('month', issued_on) AS DATE) AS month
  FROM invoice WHERE insurer_id IN (SELECT insurer_id FROM insurer)
), per_month AS (
  SELECT inv.insurer_id, inv.month, COUNT(DISTINCT it.appointment_id) AS visits, SUM(it.amount) AS amount
  FROM inv LEFT JOIN invoice_item it ON it.invoice_id = inv.invoice_id
  GROUP BY inv.insurer_id, inv.month
)
SELECT i.insurer_id, i.name AS insurer, m.month, COALESCE(m.visits, 0) AS billed_appointments,
       CAST(COALESCE(m.amount, 0) AS DECIMAL(18, 2)) AS billed_total
FROM insurer i LEFT JOIN per_month m ON m.insurer_id = i.insurer_id
