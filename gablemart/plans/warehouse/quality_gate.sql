-- uses: warehouse_columns
SELECT table_name, row_count, count(*)::INT AS column_count,
       coalesce(string_agg(column_name, ',' ORDER BY column_name)
                FILTER (filled_count = 0 AND row_count > 0), '') AS all_null_columns,
       CASE WHEN row_count = 0 THEN 'empty'
            WHEN min(filled_count) = 0 THEN 'all_null_column'
            ELSE 'pass' END AS verdict
FROM warehouse_columns
WHERE table_name <> 'zip_uad_table'
GROUP BY table_name, row_count
