SELECT a.appointment_id, p.name AS patient, d.name AS doctor, a.starts_at, a.note
FROM appointment a JOIN patient p USING (patient_id) JOIN doctor d USING (doctor_id)
JOIN coverage c ON c.patient_id = a.patient_id
WHERE c.insurer_id = 1 AND a.status = 'COMPLETED'
