SELECT seq, COALESCE((SELECT MAX(appointment_id) FROM appointment), 1) + dense_rank() OVER (ORDER BY seq) AS new_id
FROM (SELECT DISTINCT seq FROM booking_request)
