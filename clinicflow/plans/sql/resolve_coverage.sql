WITH ranked AS (
  SELECT a.appointment_id, c.coverage_id, c.insurer_id,
         row_number() OVER (PARTITION BY a.appointment_id
                            ORDER BY c.valid_until IS NULL, c.valid_until DESC, c.coverage_id) AS rn
  FROM appointment a JOIN coverage c ON c.patient_id = a.patient_id
   AND (c.valid_until IS NULL OR c.valid_until >= CAST(a.starts_at AS DATE))
)
SELECT a.appointment_id, r.coverage_id, r.insurer_id
FROM appointment a LEFT JOIN ranked r ON r.appointment_id = a.appointment_id AND r.rn = 1
