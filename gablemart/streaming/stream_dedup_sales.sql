-- uses: parsed_sales
SELECT DISTINCT * EXCLUDE (line_no, zip, year)
FROM parsed_sales
