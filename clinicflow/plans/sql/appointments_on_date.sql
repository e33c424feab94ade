SELECT p.name AS patient, d.name AS doctor, a.starts_at
FROM appointment a JOIN patient p USING (patient_id) JOIN doctor d USING (doctor_id)
WHERE a.starts_at >= TIMESTAMP '2025-06-16 00:00:00' AND a.starts_at < TIMESTAMP '2025-06-17 00:00:00'
