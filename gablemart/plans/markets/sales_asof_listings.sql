-- uses: parsed_sales, kept_listings
SELECT sale.line_no, sale.zip, last_updated, listing.line_no AS listing_line_no,
       month_start AS listing_month, median_listing_price
FROM parsed_sales AS sale
LEFT JOIN kept_listings AS listing ON listing.zip = sale.zip AND landed_at <= last_updated
WHERE sale.zip IS NOT NULL AND last_updated IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale.line_no
                           ORDER BY month_start DESC, landed_at DESC, listing.line_no DESC) = 1
