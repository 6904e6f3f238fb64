-- uses: stream_sales_zip_year
SELECT * EXCLUDE (row_count)
FROM stream_sales_zip_year
