WITH policy(role, object, action) AS (VALUES
  ('billing', 'appointment', 'select'),
  ('billing', 'appointment_procedure', 'insert'),
  ('billing', 'appointment_procedure', 'select'),
  ('billing', 'appointment_procedure', 'update'),
  ('billing', 'complete_and_bill', 'execute'),
  ('billing', 'completed_by_insurer', 'execute'),
  ('billing', 'doctor', 'select'),
  ('billing', 'insurer', 'select'),
  ('billing', 'invoice', 'insert'),
  ('billing', 'invoice', 'select'),
  ('billing', 'invoice', 'update'),
  ('billing', 'invoice_id_seq', 'select'),
  ('billing', 'invoice_id_seq', 'usage'),
  ('billing', 'invoice_item', 'insert'),
  ('billing', 'invoice_item', 'select'),
  ('billing', 'invoice_item', 'update'),
  ('billing', 'invoice_item_id_seq', 'select'),
  ('billing', 'invoice_item_id_seq', 'usage'),
  ('billing', 'monthly_billing', 'select'),
  ('billing', 'patient', 'select'),
  ('billing', 'procedure', 'select'),
  ('clinic_admin', 'appointment', '*'),
  ('clinic_admin', 'appointment_id_seq', '*'),
  ('clinic_admin', 'appointment_procedure', '*'),
  ('clinic_admin', 'appointments_on_date', '*'),
  ('clinic_admin', 'book_appointment', '*'),
  ('clinic_admin', 'complete_and_bill', '*'),
  ('clinic_admin', 'completed_by_insurer', '*'),
  ('clinic_admin', 'coverage', '*'),
  ('clinic_admin', 'coverage_id_seq', '*'),
  ('clinic_admin', 'daily_agenda', '*'),
  ('clinic_admin', 'doctor', '*'),
  ('clinic_admin', 'doctor_id_seq', '*'),
  ('clinic_admin', 'insurer', '*'),
  ('clinic_admin', 'insurer_id_seq', '*'),
  ('clinic_admin', 'invoice', '*'),
  ('clinic_admin', 'invoice_id_seq', '*'),
  ('clinic_admin', 'invoice_item', '*'),
  ('clinic_admin', 'invoice_item_id_seq', '*'),
  ('clinic_admin', 'monthly_billing', '*'),
  ('clinic_admin', 'patient', '*'),
  ('clinic_admin', 'patient_id_seq', '*'),
  ('clinic_admin', 'procedure', '*'),
  ('clinic_admin', 'procedure_id_seq', '*'),
  ('front_desk', 'appointment', 'insert'),
  ('front_desk', 'appointment', 'select'),
  ('front_desk', 'appointment', 'update'),
  ('front_desk', 'appointment_id_seq', 'select'),
  ('front_desk', 'appointment_id_seq', 'usage'),
  ('front_desk', 'appointments_on_date', 'execute'),
  ('front_desk', 'book_appointment', 'execute'),
  ('front_desk', 'coverage', 'insert'),
  ('front_desk', 'coverage', 'select'),
  ('front_desk', 'coverage', 'update'),
  ('front_desk', 'coverage_id_seq', 'select'),
  ('front_desk', 'coverage_id_seq', 'usage'),
  ('front_desk', 'daily_agenda', 'select'),
  ('front_desk', 'doctor', 'select'),
  ('front_desk', 'insurer', 'select'),
  ('front_desk', 'patient', 'insert'),
  ('front_desk', 'patient', 'select'),
  ('front_desk', 'patient', 'update'),
  ('front_desk', 'patient_id_seq', 'select'),
  ('front_desk', 'patient_id_seq', 'usage'),
  ('front_desk', 'procedure', 'select')
),
log AS (SELECT DISTINCT ON (event_id) * FROM access_log ORDER BY event_id),
labelled AS (
  SELECT l.event_id, l.user_name, l.object_name, l.action,
         l.user_name IS NOT NULL AND l.object_name IS NOT NULL AND l.action IS NOT NULL AND EXISTS (
           SELECT 1 FROM (SELECT unnest(l.role_names) AS role) r JOIN policy p
             ON p.role = lower(trim(r.role)) AND p.object = lower(trim(l.object_name))
            AND (p.action = lower(trim(l.action)) OR p.action = '*')) AS allowed
  FROM log l
)
SELECT user_name, COUNT(*) AS events, COUNT(*) FILTER (WHERE NOT allowed) AS denied FROM labelled GROUP BY user_name
