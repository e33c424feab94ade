WITH pending AS (
  SELECT *, DATE '2026-03-25' - issued_on AS age FROM invoice WHERE status = 'PENDING'
), banded AS (
  SELECT invoice_id, insurer_id, issued_on,
         CASE WHEN age IS NULL THEN 'undated' WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30'
              WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE 'over 90' END AS age_band,
         (SELECT SUM(amount) FROM invoice_item it WHERE it.invoice_id = pending.invoice_id) AS due
  FROM pending
)
SELECT b.insurer_id, ANY_VALUE(i.name) AS insurer, b.age_band, COUNT(*) AS invoices, MIN(b.issued_on) AS oldest_issued_on,
       CAST(COALESCE(SUM(b.due), 0) AS DECIMAL(18, 2)) AS amount_due
FROM banded b LEFT JOIN insurer i ON i.insurer_id = b.insurer_id
GROUP BY b.insurer_id, b.age_band
