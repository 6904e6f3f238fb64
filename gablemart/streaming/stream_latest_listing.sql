-- uses: parsed_listings
SELECT zip, month_start, line_no, landed_at, median_listing_price, active_listing_count,
       median_days_on_market
FROM parsed_listings
WHERE zip IS NOT NULL AND month_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zip
                           ORDER BY month_start DESC, landed_at DESC, line_no DESC) = 1
