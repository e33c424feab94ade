WITH times AS (
  SELECT s AS starts_at
  FROM generate_series(TIMESTAMP '2026-03-25 12:30:00', TIMESTAMP '2026-04-08 23:30:00', INTERVAL 30 MINUTES) g(s)
  WHERE isodow(s) <= 5 AND hour(s) BETWEEN 7 AND 18
)
SELECT d.doctor_id, s.starts_at, d.name AS doctor, d.specialty
FROM doctor d CROSS JOIN times s
WHERE NOT EXISTS (SELECT 1 FROM appointment a
                  WHERE a.doctor_id = d.doctor_id AND a.starts_at = s.starts_at AND a.status = 'SCHEDULED')
