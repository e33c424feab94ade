SELECT DISTINCT seq,
  CASE WHEN starts_at IS NULL THEN 'MISSING_FIELD'
       WHEN starts_at <= TIMESTAMP '2026-03-25 12:00:00' THEN 'NOT_IN_FUTURE'
       WHEN isodow(starts_at) >= 6 THEN 'WEEKEND'
       WHEN hour(starts_at) < 7 OR hour(starts_at) >= 19 THEN 'OUTSIDE_HOURS'
       WHEN minute(starts_at) NOT IN (0, 30) THEN 'OFF_GRID'
       ELSE 'OK' END AS calendar_outcome
FROM booking_request
