SELECT appointment_id, patient_id, doctor_id, starts_at FROM appointment a
WHERE status = 'COMPLETED' AND NOT EXISTS (SELECT 1 FROM invoice_item it WHERE it.appointment_id = a.appointment_id)
