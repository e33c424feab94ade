SELECT a.appointment_id,
       CASE WHEN a.status = 'COMPLETED' THEN 'PROTECTED'
            WHEN EXISTS (SELECT 1 FROM appointment_procedure ap WHERE ap.appointment_id = a.appointment_id)
              OR EXISTS (SELECT 1 FROM invoice_item it WHERE it.appointment_id = a.appointment_id)
            THEN 'REFERENCED' ELSE 'DELETED' END AS outcome
FROM appointment a WHERE a.starts_at < TIMESTAMP '2024-07-01 00:00:00'
