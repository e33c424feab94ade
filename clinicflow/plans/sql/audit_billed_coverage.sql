WITH billed AS (
  SELECT it.item_id, it.appointment_id, i.insurer_id AS billed, a.patient_id, CAST(a.starts_at AS DATE) AS day
  FROM invoice_item it JOIN invoice i ON i.invoice_id = it.invoice_id
  JOIN appointment a ON a.appointment_id = it.appointment_id
), cards AS (
  SELECT b.item_id, c.coverage_id, c.insurer_id, c.valid_until, c.insurer_id = b.billed AS own, s.valid_from > b.day AS later,
         COALESCE(s.valid_from <= b.day, s.valid_from IS NULL) AND COALESCE(c.valid_until >= b.day, c.valid_until IS NULL) AS in_force
  FROM billed b JOIN coverage c ON c.patient_id = b.patient_id LEFT JOIN coverage_start s ON s.coverage_id = c.coverage_id
), due AS (
  SELECT DISTINCT ON (item_id) item_id, insurer_id FROM cards WHERE in_force
  ORDER BY item_id, valid_until DESC NULLS LAST, coverage_id
), judged AS (
  SELECT item_id, bool_or(own AND in_force) AS covered, bool_or(in_force) AS other, bool_or(own AND later) AS later, bool_or(own) AS own
  FROM cards GROUP BY item_id
)
SELECT b.item_id, b.appointment_id, b.billed AS billed_insurer_id,
       CASE WHEN b.day IS NULL THEN 'UNDATED' WHEN j.covered THEN 'COVERED' WHEN j.other THEN 'OTHER_INSURER'
            WHEN j.later THEN 'NOT_STARTED' WHEN j.own THEN 'EXPIRED' ELSE 'NO_CARD' END AS verdict,
       CASE WHEN b.day IS NOT NULL THEN d.insurer_id END AS due_insurer_id
FROM billed b LEFT JOIN judged j ON j.item_id = b.item_id LEFT JOIN due d ON d.item_id = b.item_id
