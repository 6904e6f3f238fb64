-- uses: parsed_sales, parsed_listings
SELECT sale.line_no AS sale_line_no, listing.line_no AS listing_line_no, sale.zip, month_start,
       median_sale_price, median_listing_price
FROM parsed_sales AS sale
JOIN parsed_listings AS listing
    ON listing.zip = sale.zip AND month_start = date_trunc('month', period_end)
WHERE last_updated BETWEEN landed_at - INTERVAL 744 HOUR AND landed_at + INTERVAL 744 HOUR
