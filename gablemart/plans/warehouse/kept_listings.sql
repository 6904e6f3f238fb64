-- The listing rows that count toward the warehouse.
-- uses: parsed_listings
SELECT *
FROM parsed_listings
WHERE NOT is_footer AND zip IS NOT NULL AND month_start IS NOT NULL
