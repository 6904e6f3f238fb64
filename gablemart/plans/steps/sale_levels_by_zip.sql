-- uses: parsed_sales
SELECT zip, avg(median_sale_price) AS median_sale_price,
       avg(median_list_price) AS median_list_price, avg(median_ppsf) AS median_ppsf,
       avg(avg_sale_to_list) AS avg_sale_to_list
FROM parsed_sales
WHERE zip IS NOT NULL AND year IS NOT NULL
GROUP BY zip
