WITH s AS (SELECT * FROM appointment WHERE status = 'SCHEDULED' AND starts_at IS NOT NULL),
c AS (SELECT doctor_id, starts_at, COUNT(*) AS clash_count FROM s GROUP BY doctor_id, starts_at HAVING COUNT(*) > 1)
SELECT s.appointment_id, s.doctor_id, s.starts_at, c.clash_count FROM s JOIN c USING (doctor_id, starts_at)
