-- uses: sales_zip_year
SELECT zip, sum(homes_sold) AS homes_sold, sum(pending_sales) AS pending_sales,
       sum(new_listings) AS new_listings, sum(inventory) AS inventory
FROM sales_zip_year
GROUP BY zip
