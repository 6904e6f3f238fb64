-- uses: warehouse_columns, quality_gate
SELECT warehouse_columns.*, verdict
FROM warehouse_columns
LEFT JOIN quality_gate USING (table_name)
