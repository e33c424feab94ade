WITH r AS (SELECT DISTINCT seq, doctor_id, starts_at FROM booking_request
           WHERE doctor_id IS NOT NULL AND starts_at IS NOT NULL),
held AS (SELECT DISTINCT doctor_id, starts_at FROM appointment WHERE status = 'SCHEDULED'),
first AS (SELECT doctor_id, starts_at, MIN(seq) AS first_seq FROM r GROUP BY doctor_id, starts_at)
SELECT r.seq,
  CASE WHEN h.doctor_id IS NOT NULL THEN 'HELD' WHEN r.seq > f.first_seq THEN 'LOST' ELSE 'WON' END AS slot_outcome,
  CASE WHEN h.doctor_id IS NULL THEN f.first_seq END AS winner_seq
FROM r LEFT JOIN held h USING (doctor_id, starts_at) JOIN first f USING (doctor_id, starts_at)
