SELECT 'patient' AS table_name, 'not_null:patient_id' AS rule, COALESCE(CAST(patient_id AS VARCHAR), 'null') AS row_key FROM patient WHERE patient_id IS NULL
UNION ALL
SELECT 'patient' AS table_name, 'not_null:name' AS rule, COALESCE(CAST(patient_id AS VARCHAR), 'null') AS row_key FROM patient WHERE name IS NULL
UNION ALL
SELECT 'patient' AS table_name, 'not_null:tax_id' AS rule, COALESCE(CAST(patient_id AS VARCHAR), 'null') AS row_key FROM patient WHERE tax_id IS NULL
UNION ALL
SELECT 'doctor' AS table_name, 'not_null:doctor_id' AS rule, COALESCE(CAST(doctor_id AS VARCHAR), 'null') AS row_key FROM doctor WHERE doctor_id IS NULL
UNION ALL
SELECT 'doctor' AS table_name, 'not_null:name' AS rule, COALESCE(CAST(doctor_id AS VARCHAR), 'null') AS row_key FROM doctor WHERE name IS NULL
UNION ALL
SELECT 'doctor' AS table_name, 'not_null:license_no' AS rule, COALESCE(CAST(doctor_id AS VARCHAR), 'null') AS row_key FROM doctor WHERE license_no IS NULL
UNION ALL
SELECT 'insurer' AS table_name, 'not_null:insurer_id' AS rule, COALESCE(CAST(insurer_id AS VARCHAR), 'null') AS row_key FROM insurer WHERE insurer_id IS NULL
UNION ALL
SELECT 'insurer' AS table_name, 'not_null:name' AS rule, COALESCE(CAST(insurer_id AS VARCHAR), 'null') AS row_key FROM insurer WHERE name IS NULL
UNION ALL
SELECT 'coverage' AS table_name, 'not_null:coverage_id' AS rule, COALESCE(CAST(coverage_id AS VARCHAR), 'null') AS row_key FROM coverage WHERE coverage_id IS NULL
UNION ALL
SELECT 'coverage' AS table_name, 'not_null:patient_id' AS rule, COALESCE(CAST(coverage_id AS VARCHAR), 'null') AS row_key FROM coverage WHERE patient_id IS NULL
UNION ALL
SELECT 'coverage' AS table_name, 'not_null:insurer_id' AS rule, COALESCE(CAST(coverage_id AS VARCHAR), 'null') AS row_key FROM coverage WHERE insurer_id IS NULL
UNION ALL
SELECT 'appointment' AS table_name, 'not_null:appointment_id' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') AS row_key FROM appointment WHERE appointment_id IS NULL
UNION ALL
SELECT 'appointment' AS table_name, 'not_null:patient_id' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') AS row_key FROM appointment WHERE patient_id IS NULL
UNION ALL
SELECT 'appointment' AS table_name, 'not_null:doctor_id' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') AS row_key FROM appointment WHERE doctor_id IS NULL
UNION ALL
SELECT 'appointment' AS table_name, 'not_null:starts_at' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') AS row_key FROM appointment WHERE starts_at IS NULL
UNION ALL
SELECT 'price_list' AS table_name, 'not_null:procedure_id' AS rule, COALESCE(CAST(procedure_id AS VARCHAR), 'null') AS row_key FROM price_list WHERE procedure_id IS NULL
UNION ALL
SELECT 'price_list' AS table_name, 'not_null:description' AS rule, COALESCE(CAST(procedure_id AS VARCHAR), 'null') AS row_key FROM price_list WHERE description IS NULL
UNION ALL
SELECT 'price_list' AS table_name, 'not_null:price' AS rule, COALESCE(CAST(procedure_id AS VARCHAR), 'null') AS row_key FROM price_list WHERE price IS NULL
UNION ALL
SELECT 'appointment_procedure' AS table_name, 'not_null:appointment_id' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') || '/' || COALESCE(CAST(procedure_id AS VARCHAR), 'null') AS row_key FROM appointment_procedure WHERE appointment_id IS NULL
UNION ALL
SELECT 'appointment_procedure' AS table_name, 'not_null:procedure_id' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') || '/' || COALESCE(CAST(procedure_id AS VARCHAR), 'null') AS row_key FROM appointment_procedure WHERE procedure_id IS NULL
UNION ALL
SELECT 'invoice' AS table_name, 'not_null:invoice_id' AS rule, COALESCE(CAST(invoice_id AS VARCHAR), 'null') AS row_key FROM invoice WHERE invoice_id IS NULL
UNION ALL
SELECT 'invoice' AS table_name, 'not_null:insurer_id' AS rule, COALESCE(CAST(invoice_id AS VARCHAR), 'null') AS row_key FROM invoice WHERE insurer_id IS NULL
UNION ALL
SELECT 'invoice_item' AS table_name, 'not_null:item_id' AS rule, COALESCE(CAST(item_id AS VARCHAR), 'null') AS row_key FROM invoice_item WHERE item_id IS NULL
UNION ALL
SELECT 'invoice_item' AS table_name, 'not_null:invoice_id' AS rule, COALESCE(CAST(item_id AS VARCHAR), 'null') AS row_key FROM invoice_item WHERE invoice_id IS NULL
UNION ALL
SELECT 'invoice_item' AS table_name, 'not_null:appointment_id' AS rule, COALESCE(CAST(item_id AS VARCHAR), 'null') AS row_key FROM invoice_item WHERE appointment_id IS NULL
UNION ALL
SELECT 'invoice_item' AS table_name, 'not_null:amount' AS rule, COALESCE(CAST(item_id AS VARCHAR), 'null') AS row_key FROM invoice_item WHERE amount IS NULL
