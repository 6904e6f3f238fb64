-- uses: appraisal_zip_year, sales_zip_year, listings_zip_year, value_index_zip_year
WITH covered AS (
    SELECT zip, year, bool_or(source = 1) AS has_appraisals, bool_or(source = 2) AS has_sales,
           bool_or(source = 3) AS has_listings, bool_or(source = 4) AS has_index
    FROM (SELECT zip, year, 1 AS source FROM appraisal_zip_year
          UNION ALL SELECT zip, year, 2 FROM sales_zip_year
          UNION ALL SELECT zip, year, 3 FROM listings_zip_year
          UNION ALL SELECT zip, year, 4 FROM value_index_zip_year)
    GROUP BY ALL
)
SELECT *, zip_count / sum(zip_count) OVER (PARTITION BY year) AS zip_share
FROM (SELECT * EXCLUDE (zip), count(*) AS zip_count FROM covered GROUP BY ALL)
