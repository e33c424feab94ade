SELECT a.appointment_id, CAST(a.starts_at AS DATE) AS day, strftime(a.starts_at, '%H:%M') AS time_of_day,
       d.name AS doctor, p.name AS patient, a.status
FROM appointment a JOIN patient p USING (patient_id) JOIN doctor d USING (doctor_id)
