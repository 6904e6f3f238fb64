-- uses: parsed_listings
SELECT line_no, month_date_yyyymm, month_start
FROM parsed_listings
