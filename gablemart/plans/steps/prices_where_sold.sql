-- uses: sales_zip_year, listings_zip_year, value_index_zip_year
SELECT zip, year, median_sale_price, listings_zip_year.median_list_price, zhvi_usd_dominated
FROM sales_zip_year
LEFT JOIN listings_zip_year USING (zip, year)
LEFT JOIN value_index_zip_year USING (zip, year)
