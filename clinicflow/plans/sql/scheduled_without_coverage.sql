SELECT appointment_id, patient_id, doctor_id, starts_at FROM appointment a
WHERE status = 'SCHEDULED' AND NOT EXISTS (
  SELECT 1 FROM coverage c WHERE c.patient_id = a.patient_id
    AND (c.valid_until IS NULL OR c.valid_until >= CAST(a.starts_at AS DATE)))
