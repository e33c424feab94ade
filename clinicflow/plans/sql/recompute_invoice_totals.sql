SELECT i.invoice_id, i.insurer_id, i.issued_on,
       CAST(COALESCE((SELECT SUM(amount) FROM invoice_item it WHERE it.invoice_id = i.invoice_id), 0)
            AS DECIMAL(18, 2)) AS total,
       i.status
FROM invoice i
