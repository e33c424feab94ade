SELECT it.item_id, it.appointment_id, a.status AS visit_status
FROM invoice_item it LEFT JOIN appointment a ON a.appointment_id = it.appointment_id
WHERE a.status IS DISTINCT FROM 'COMPLETED'
