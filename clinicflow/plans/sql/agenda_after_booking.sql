WITH r AS (SELECT DISTINCT seq, received_at, patient_id, doctor_id, starts_at, note FROM booking_request),
held AS (SELECT DISTINCT doctor_id, starts_at FROM appointment WHERE status = 'SCHEDULED'),
d AS (
  SELECT r.*, CAST(r.received_at AS DATE) AS batch_day,
    CASE WHEN r.patient_id IS NULL OR r.doctor_id IS NULL OR r.starts_at IS NULL THEN 'MISSING_FIELD'
         WHEN NOT EXISTS (SELECT 1 FROM patient p WHERE p.patient_id = r.patient_id) THEN 'UNKNOWN_PATIENT'
         WHEN NOT EXISTS (SELECT 1 FROM doctor x WHERE x.doctor_id = r.doctor_id) THEN 'UNKNOWN_DOCTOR'
         WHEN r.starts_at <= TIMESTAMP '2026-03-25 12:00:00' THEN 'NOT_IN_FUTURE'
         WHEN isodow(r.starts_at) >= 6 THEN 'WEEKEND'
         WHEN hour(r.starts_at) < 7 OR hour(r.starts_at) >= 19 THEN 'OUTSIDE_HOURS'
         WHEN minute(r.starts_at) NOT IN (0, 30) THEN 'OFF_GRID'
         WHEN EXISTS (SELECT 1 FROM held h WHERE h.doctor_id = r.doctor_id AND h.starts_at = r.starts_at)
           THEN 'SLOT_TAKEN'
    END AS failure
  FROM r
),
w AS (SELECT doctor_id, starts_at, MIN(seq) AS winner FROM d WHERE failure IS NULL GROUP BY doctor_id, starts_at),
o AS (SELECT d.*, COALESCE(d.failure, CASE WHEN d.seq = w.winner THEN 'ACCEPTED' ELSE 'SLOT_TAKEN' END) AS outcome
      FROM d LEFT JOIN w USING (doctor_id, starts_at)),
booked AS (
  SELECT o.*, CASE WHEN outcome = 'ACCEPTED' THEN COALESCE((SELECT MAX(appointment_id) FROM appointment), 1)
                   + row_number() OVER (PARTITION BY outcome = 'ACCEPTED' ORDER BY seq) END AS appointment_id
  FROM o
)
, after AS (
  SELECT appointment_id, patient_id, doctor_id, starts_at, status, note FROM appointment
  UNION ALL
  SELECT appointment_id, patient_id, doctor_id, starts_at, 'SCHEDULED', note FROM booked WHERE outcome = 'ACCEPTED'
)
SELECT a.appointment_id, CAST(a.starts_at AS DATE) AS day,
       strftime(a.starts_at, '%H:%M') AS time_of_day, dr.name AS doctor, p.name AS patient, a.status
FROM after a JOIN patient p USING (patient_id) JOIN doctor dr USING (doctor_id)
