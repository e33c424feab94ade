SELECT 'appointment' AS table_name, 'domain:status' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') AS row_key FROM appointment WHERE status NOT IN ('SCHEDULED','COMPLETED','CANCELLED')
UNION ALL
SELECT 'price_list' AS table_name, 'domain:price' AS rule, COALESCE(CAST(procedure_id AS VARCHAR), 'null') AS row_key FROM price_list WHERE price < 0
UNION ALL
SELECT 'appointment_procedure' AS table_name, 'domain:quantity' AS rule, COALESCE(CAST(appointment_id AS VARCHAR), 'null') || '/' || COALESCE(CAST(procedure_id AS VARCHAR), 'null') AS row_key FROM appointment_procedure WHERE quantity <= 0
UNION ALL
SELECT 'invoice' AS table_name, 'domain:status' AS rule, COALESCE(CAST(invoice_id AS VARCHAR), 'null') AS row_key FROM invoice WHERE status NOT IN ('PENDING','PAID','CANCELLED')
UNION ALL
SELECT 'invoice_item' AS table_name, 'domain:amount' AS rule, COALESCE(CAST(item_id AS VARCHAR), 'null') AS row_key FROM invoice_item WHERE amount < 0
