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
