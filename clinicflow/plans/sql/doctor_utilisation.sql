WITH counted AS (
  SELECT doctor_id, status, CAST(date_trunc('week', starts_at) AS DATE) AS week,
         CASE WHEN isodow(starts_at) <= 5 AND hour(starts_at) BETWEEN 7 AND 18
              THEN time_bucket(INTERVAL 30 MINUTES, starts_at) END AS slot
  FROM appointment WHERE status IN ('SCHEDULED', 'COMPLETED') AND starts_at IS NOT NULL
)
SELECT c.doctor_id, c.week, ANY_VALUE(d.name) AS doctor, COUNT(*) FILTER (WHERE c.status = 'SCHEDULED') AS scheduled,
       COUNT(*) FILTER (WHERE c.status = 'COMPLETED') AS completed, COUNT(DISTINCT c.slot) AS used_slots,
       COUNT(DISTINCT c.slot) / 120.0::DOUBLE AS utilisation
FROM counted c JOIN doctor d ON d.doctor_id = c.doctor_id
GROUP BY c.doctor_id, c.week
