SELECT r.seq, r.appointment_id,
  CASE WHEN r.appointment_id IS NULL THEN 'MISSING_FIELD'
       WHEN a.status IS NULL THEN 'UNKNOWN_APPOINTMENT'
       WHEN a.status = 'COMPLETED' THEN 'ALREADY_COMPLETED'
       WHEN a.status = 'CANCELLED' THEN 'CANCELLED'
       WHEN EXISTS (SELECT 1 FROM invoice_item it WHERE it.appointment_id = r.appointment_id) THEN 'ALREADY_BILLED'
       ELSE 'OK' END AS visit_outcome
FROM (SELECT DISTINCT seq, appointment_id FROM billing_request) r
LEFT JOIN appointment a ON a.appointment_id = r.appointment_id
