-- uses: parsed_sales, kept_listings
SELECT sale.line_no, sale.zip, period_end, count(listing.line_no) AS listing_rows,
       avg(median_listing_price) AS list_price,
       any_value(median_sale_price) / avg(median_listing_price) AS sale_to_list
FROM parsed_sales AS sale
LEFT JOIN kept_listings AS listing
    ON listing.zip = sale.zip AND median_listing_price > 0
   AND month_start BETWEEN period_begin AND period_end
WHERE sale.zip IS NOT NULL AND period_begin IS NOT NULL AND period_end IS NOT NULL
GROUP BY ALL
