SELECT 'patient' AS table_name, 'unique:patient_id' AS rule, COALESCE(CAST(patient_id AS VARCHAR), 'null') AS row_key FROM patient WHERE patient_id IS NOT NULL AND (patient_id) IN (SELECT (patient_id) FROM patient WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'patient' AS table_name, 'unique:tax_id' AS rule, COALESCE(CAST(patient_id AS VARCHAR), 'null') AS row_key FROM patient WHERE tax_id IS NOT NULL AND (tax_id) IN (SELECT (tax_id) FROM patient WHERE tax_id IS NOT NULL GROUP BY tax_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'doctor' AS table_name, 'unique:doctor_id' AS rule, COALESCE(CAST(doctor_id AS VARCHAR), 'null') AS row_key FROM doctor WHERE doctor_id IS NOT NULL AND (doctor_id) IN (SELECT (doctor_id) FROM doctor WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'doctor' AS table_name, 'unique:license_no' AS rule, COALESCE(CAST(doctor_id AS VARCHAR), 'null') AS row_key FROM doctor WHERE license_no IS NOT NULL AND (license_no) IN (SELECT (license_no) FROM doctor WHERE license_no IS NOT NULL GROUP BY license_no HAVING COUNT(*) > 1)
UNION ALL
SELECT 'insurer' AS table_name, 'unique:insurer_id' AS rule, COALESCE(CAST(insurer_id AS VARCHAR), 'null') AS row_key FROM insurer WHERE insurer_id IS NOT NULL AND (insurer_id) IN (SELECT (insurer_id) FROM insurer WHERE insurer_id IS NOT NULL GROUP BY insurer_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'insurer' AS table_name, 'unique:tax_id' AS rule, COALESCE(CAST(insurer_id AS VARCHAR), 'null') AS row_key FROM insurer WHERE tax_id IS NOT NULL AND (tax_id) IN (SELECT (tax_id) FROM insurer WHERE tax_id IS NOT NULL GROUP BY tax_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'coverage' AS table_name, 'unique:coverage_id' AS rule, COALESCE(CAST(coverage_id AS VARCHAR), 'null') AS row_key FROM coverage WHERE coverage_id IS NOT NULL AND (coverage_id) IN (SELECT (coverage_id) FROM coverage WHERE coverage_id IS NOT NULL GROUP BY coverage_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'appointment' AS table_name, 'unique:appointment_id' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') AS row_key FROM appointment WHERE appointment_id IS NOT NULL AND (appointment_id) IN (SELECT (appointment_id) FROM appointment WHERE appointment_id IS NOT NULL GROUP BY appointment_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'price_list' AS table_name, 'unique:procedure_id' AS rule, COALESCE(CAST(procedure_id AS VARCHAR), 'null') AS row_key FROM price_list WHERE procedure_id IS NOT NULL AND (procedure_id) IN (SELECT (procedure_id) FROM price_list WHERE procedure_id IS NOT NULL GROUP BY procedure_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'appointment_procedure' AS table_name, 'unique:appointment_id,procedure_id' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') || '/' || COALESCE(CAST(procedure_id AS VARCHAR), 'null') AS row_key FROM appointment_procedure WHERE appointment_id IS NOT NULL AND procedure_id IS NOT NULL AND (appointment_id, procedure_id) IN (SELECT (appointment_id, procedure_id) FROM appointment_procedure WHERE appointment_id IS NOT NULL AND procedure_id IS NOT NULL GROUP BY appointment_id, procedure_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'invoice' AS table_name, 'unique:invoice_id' AS rule, COALESCE(CAST(invoice_id AS VARCHAR), 'null') AS row_key FROM invoice WHERE invoice_id IS NOT NULL AND (invoice_id) IN (SELECT (invoice_id) FROM invoice WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'invoice_item' AS table_name, 'unique:item_id' AS rule, COALESCE(CAST(item_id AS VARCHAR), 'null') AS row_key FROM invoice_item WHERE item_id IS NOT NULL AND (item_id) IN (SELECT (item_id) FROM invoice_item WHERE item_id IS NOT NULL GROUP BY item_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'invoice_item' AS table_name, 'unique:appointment_id' AS rule, COALESCE(CAST(item_id AS VARCHAR), 'null') AS row_key FROM invoice_item WHERE appointment_id IS NOT NULL AND (appointment_id) IN (SELECT (appointment_id) FROM invoice_item WHERE appointment_id IS NOT NULL GROUP BY appointment_id HAVING COUNT(*) > 1)
