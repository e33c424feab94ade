WITH s AS (
  SELECT invoice_id, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18, 2)) AS item_total, COUNT(*) AS item_count
  FROM invoice_item GROUP BY invoice_id
)
SELECT i.invoice_id, CAST(i.total AS DECIMAL(18, 2)) AS stored_total,
       COALESCE(s.item_total, CAST(0 AS DECIMAL(18, 2))) AS item_total, COALESCE(s.item_count, 0) AS item_count
FROM invoice i LEFT JOIN s USING (invoice_id)
WHERE i.total IS DISTINCT FROM COALESCE(s.item_total, 0)
