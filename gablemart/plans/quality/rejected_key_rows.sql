-- uses: parsed_listings, parsed_sales, postal_zips
SELECT 'listing_months' AS table_name, line_no,
       if(zip IS NULL, 'bad_zip', 'bad_period') AS reason,
       if(zip IS NULL, postal_code, month_date_yyyymm) AS raw_value
FROM parsed_listings
WHERE NOT is_footer AND (zip IS NULL OR month_start IS NULL)
UNION ALL
SELECT 'sale_periods', line_no, if(zip IS NULL, 'bad_zip', 'bad_period'),
       if(zip IS NULL, region, NULL)
FROM parsed_sales
WHERE zip IS NULL OR period_end IS NULL
UNION ALL
SELECT 'postal_places', line_no, 'bad_zip', postal_code
FROM postal_zips
WHERE zip IS NULL
