-- uses: parsed_listings
WITH prices AS (
    SELECT zip, month_start, median_listing_price AS price
    FROM parsed_listings
    QUALIFY row_number() OVER (PARTITION BY zip, month_start
                               ORDER BY landed_at DESC, line_no DESC) = 1
        AND price > 0
)
SELECT now.zip, now.month_start, now.price, past.price AS previous_price,
       now.price / past.price AS price_ratio
FROM prices AS now
JOIN prices AS past ON past.zip = now.zip AND past.month_start + INTERVAL 1 MONTH = now.month_start
WHERE 5 * now.price <= 4 * past.price
