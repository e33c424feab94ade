SELECT 'coverage' AS table_name, 'fk:patient_id' AS rule, COALESCE(CAST(coverage_id AS VARCHAR), 'null') AS row_key, patient_id AS missing_id FROM coverage WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patient WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'coverage' AS table_name, 'fk:insurer_id' AS rule, COALESCE(CAST(coverage_id AS VARCHAR), 'null') AS row_key, insurer_id AS missing_id FROM coverage WHERE insurer_id IS NOT NULL AND insurer_id NOT IN (SELECT insurer_id FROM insurer WHERE insurer_id IS NOT NULL)
UNION ALL
SELECT 'appointment' AS table_name, 'fk:patient_id' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') AS row_key, patient_id AS missing_id FROM appointment WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patient WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'appointment' AS table_name, 'fk:doctor_id' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') AS row_key, doctor_id AS missing_id FROM appointment WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctor WHERE doctor_id IS NOT NULL)
UNION ALL
SELECT 'appointment_procedure' AS table_name, 'fk:appointment_id' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') || '/' || COALESCE(CAST(procedure_id AS VARCHAR), 'null') AS row_key, appointment_id AS missing_id FROM appointment_procedure WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM appointment WHERE appointment_id IS NOT NULL)
UNION ALL
SELECT 'appointment_procedure' AS table_name, 'fk:procedure_id' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') || '/' || COALESCE(CAST(procedure_id AS VARCHAR), 'null') AS row_key, procedure_id AS missing_id FROM appointment_procedure WHERE procedure_id IS NOT NULL AND procedure_id NOT IN (SELECT procedure_id FROM price_list WHERE procedure_id IS NOT NULL)
UNION ALL
SELECT 'invoice' AS table_name, 'fk:insurer_id' AS rule, COALESCE(CAST(invoice_id AS VARCHAR), 'null') AS row_key, insurer_id AS missing_id FROM invoice WHERE insurer_id IS NOT NULL AND insurer_id NOT IN (SELECT insurer_id FROM insurer WHERE insurer_id IS NOT NULL)
UNION ALL
SELECT 'invoice_item' AS table_name, 'fk:invoice_id' AS rule, COALESCE(CAST(item_id AS VARCHAR), 'null') AS row_key, invoice_id AS missing_id FROM invoice_item WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoice WHERE invoice_id IS NOT NULL)
UNION ALL
SELECT 'invoice_item' AS table_name, 'fk:appointment_id' AS rule, COALESCE(CAST(item_id AS VARCHAR), 'null') AS row_key, appointment_id AS missing_id FROM invoice_item WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM appointment WHERE appointment_id IS NOT NULL)
