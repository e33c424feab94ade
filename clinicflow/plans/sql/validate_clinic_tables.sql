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
UNION ALL
SELECT 'appointment' AS table_name, 'domain:status' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') AS row_key FROM appointment WHERE status NOT IN ('SCHEDULED','COMPLETED','CANCELLED')
UNION ALL
SELECT 'price_list' AS table_name, 'domain:price' AS rule, COALESCE(CAST(procedure_id AS VARCHAR), 'null') AS row_key FROM price_list WHERE price < 0
UNION ALL
SELECT 'appointment_procedure' AS table_name, 'domain:quantity' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') || '/' || COALESCE(CAST(procedure_id AS VARCHAR), 'null') AS row_key FROM appointment_procedure WHERE quantity <= 0
UNION ALL
SELECT 'invoice' AS table_name, 'domain:status' AS rule, COALESCE(CAST(invoice_id AS VARCHAR), 'null') AS row_key FROM invoice WHERE status NOT IN ('PENDING','PAID','CANCELLED')
UNION ALL
SELECT 'invoice_item' AS table_name, 'domain:amount' AS rule, COALESCE(CAST(item_id AS VARCHAR), 'null') AS row_key FROM invoice_item WHERE amount < 0
UNION ALL
SELECT 'patient' AS table_name, 'width:name' AS rule, COALESCE(CAST(patient_id AS VARCHAR), 'null') AS row_key FROM patient WHERE length(rtrim(name, ' ')) > 100
UNION ALL
SELECT 'patient' AS table_name, 'width:tax_id' AS rule, COALESCE(CAST(patient_id AS VARCHAR), 'null') AS row_key FROM patient WHERE length(rtrim(tax_id, ' ')) > 14
UNION ALL
SELECT 'patient' AS table_name, 'width:phone' AS rule, COALESCE(CAST(patient_id AS VARCHAR), 'null') AS row_key FROM patient WHERE length(rtrim(phone, ' ')) > 20
UNION ALL
SELECT 'patient' AS table_name, 'width:email' AS rule, COALESCE(CAST(patient_id AS VARCHAR), 'null') AS row_key FROM patient WHERE length(rtrim(email, ' ')) > 100
UNION ALL
SELECT 'doctor' AS table_name, 'width:name' AS rule, COALESCE(CAST(doctor_id AS VARCHAR), 'null') AS row_key FROM doctor WHERE length(rtrim(name, ' ')) > 100
UNION ALL
SELECT 'doctor' AS table_name, 'width:license_no' AS rule, COALESCE(CAST(doctor_id AS VARCHAR), 'null') AS row_key FROM doctor WHERE length(rtrim(license_no, ' ')) > 20
UNION ALL
SELECT 'doctor' AS table_name, 'width:specialty' AS rule, COALESCE(CAST(doctor_id AS VARCHAR), 'null') AS row_key FROM doctor WHERE length(rtrim(specialty, ' ')) > 50
UNION ALL
SELECT 'insurer' AS table_name, 'width:name' AS rule, COALESCE(CAST(insurer_id AS VARCHAR), 'null') AS row_key FROM insurer WHERE length(rtrim(name, ' ')) > 100
UNION ALL
SELECT 'insurer' AS table_name, 'width:tax_id' AS rule, COALESCE(CAST(insurer_id AS VARCHAR), 'null') AS row_key FROM insurer WHERE length(rtrim(tax_id, ' ')) > 18
UNION ALL
SELECT 'insurer' AS table_name, 'width:phone' AS rule, COALESCE(CAST(insurer_id AS VARCHAR), 'null') AS row_key FROM insurer WHERE length(rtrim(phone, ' ')) > 20
UNION ALL
SELECT 'coverage' AS table_name, 'width:card_no' AS rule, COALESCE(CAST(coverage_id AS VARCHAR), 'null') AS row_key FROM coverage WHERE length(rtrim(card_no, ' ')) > 50
UNION ALL
SELECT 'appointment' AS table_name, 'width:status' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') AS row_key FROM appointment WHERE length(rtrim(status, ' ')) > 20
UNION ALL
SELECT 'price_list' AS table_name, 'width:description' AS rule, COALESCE(CAST(procedure_id AS VARCHAR), 'null') AS row_key FROM price_list WHERE length(rtrim(description, ' ')) > 100
UNION ALL
SELECT 'price_list' AS table_name, 'width:price' AS rule, COALESCE(CAST(procedure_id AS VARCHAR), 'null') AS row_key FROM price_list WHERE abs(price) > 99999999.99
UNION ALL
SELECT 'invoice' AS table_name, 'width:status' AS rule, COALESCE(CAST(invoice_id AS VARCHAR), 'null') AS row_key FROM invoice WHERE length(rtrim(status, ' ')) > 20
UNION ALL
SELECT 'invoice_item' AS table_name, 'width:amount' AS rule, COALESCE(CAST(item_id AS VARCHAR), 'null') AS row_key FROM invoice_item WHERE abs(amount) > 99999999.99
UNION ALL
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
UNION ALL
SELECT table_name, rule, row_key FROM (SELECT 'coverage' AS table_name, 'fk:patient_id' AS rule, COALESCE(CAST(coverage_id AS VARCHAR), 'null') AS row_key, patient_id AS missing_id FROM coverage WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patient WHERE patient_id IS NOT NULL))
UNION ALL
SELECT table_name, rule, row_key FROM (SELECT 'coverage' AS table_name, 'fk:insurer_id' AS rule, COALESCE(CAST(coverage_id AS VARCHAR), 'null') AS row_key, insurer_id AS missing_id FROM coverage WHERE insurer_id IS NOT NULL AND insurer_id NOT IN (SELECT insurer_id FROM insurer WHERE insurer_id IS NOT NULL))
UNION ALL
SELECT table_name, rule, row_key FROM (SELECT 'appointment' AS table_name, 'fk:patient_id' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') AS row_key, patient_id AS missing_id FROM appointment WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patient WHERE patient_id IS NOT NULL))
UNION ALL
SELECT table_name, rule, row_key FROM (SELECT 'appointment' AS table_name, 'fk:doctor_id' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') AS row_key, doctor_id AS missing_id FROM appointment WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctor WHERE doctor_id IS NOT NULL))
UNION ALL
SELECT table_name, rule, row_key FROM (SELECT 'appointment_procedure' AS table_name, 'fk:appointment_id' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') || '/' || COALESCE(CAST(procedure_id AS VARCHAR), 'null') AS row_key, appointment_id AS missing_id FROM appointment_procedure WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM appointment WHERE appointment_id IS NOT NULL))
UNION ALL
SELECT table_name, rule, row_key FROM (SELECT 'appointment_procedure' AS table_name, 'fk:procedure_id' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') || '/' || COALESCE(CAST(procedure_id AS VARCHAR), 'null') AS row_key, procedure_id AS missing_id FROM appointment_procedure WHERE procedure_id IS NOT NULL AND procedure_id NOT IN (SELECT procedure_id FROM price_list WHERE procedure_id IS NOT NULL))
UNION ALL
SELECT table_name, rule, row_key FROM (SELECT 'invoice' AS table_name, 'fk:insurer_id' AS rule, COALESCE(CAST(invoice_id AS VARCHAR), 'null') AS row_key, insurer_id AS missing_id FROM invoice WHERE insurer_id IS NOT NULL AND insurer_id NOT IN (SELECT insurer_id FROM insurer WHERE insurer_id IS NOT NULL))
UNION ALL
SELECT table_name, rule, row_key FROM (SELECT 'invoice_item' AS table_name, 'fk:invoice_id' AS rule, COALESCE(CAST(item_id AS VARCHAR), 'null') AS row_key, invoice_id AS missing_id FROM invoice_item WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoice WHERE invoice_id IS NOT NULL))
UNION ALL
SELECT table_name, rule, row_key FROM (SELECT 'invoice_item' AS table_name, 'fk:appointment_id' AS rule, COALESCE(CAST(item_id AS VARCHAR), 'null') AS row_key, appointment_id AS missing_id FROM invoice_item WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM appointment WHERE appointment_id IS NOT NULL))
UNION ALL
SELECT 'appointment' AS table_name, 'unique:doctor_id,starts_at where scheduled' AS rule, CAST(appointment_id AS VARCHAR) AS row_key FROM appointment a WHERE status = 'SCHEDULED' AND starts_at IS NOT NULL AND (doctor_id, starts_at) IN (SELECT (doctor_id, starts_at) FROM appointment WHERE status = 'SCHEDULED' AND starts_at IS NOT NULL GROUP BY doctor_id, starts_at HAVING COUNT(*) > 1)
