-- uses: appraisal_zip_year, sales_zip_year, listings_zip_year, value_index_zip_year
SELECT *
FROM (SELECT zip, year, COLUMNS(* EXCLUDE (zip, year)) AS '\0_uad' FROM appraisal_zip_year)
FULL JOIN (SELECT zip, year, COLUMNS(* EXCLUDE (zip, year)) AS '\0_redfin' FROM sales_zip_year)
    USING (zip, year)
FULL JOIN (SELECT zip, year, COLUMNS(* EXCLUDE (zip, year)) AS '\0_realtor' FROM listings_zip_year)
    USING (zip, year)
FULL JOIN (SELECT zip, year, zhvi_usd_dominated AS zhvi_usd_dominated_zillow
           FROM value_index_zip_year)
    USING (zip, year)
