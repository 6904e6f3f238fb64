-- uses: parsed_sales
SELECT line_no, region, zip
FROM parsed_sales
