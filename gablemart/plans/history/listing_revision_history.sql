-- uses: kept_listings
WITH landings AS (
    SELECT *,
           [median_listing_price, average_listing_price, active_listing_count,
            median_days_on_market, new_listing_count, price_increased_count, price_reduced_count,
            pending_listing_count, median_listing_price_per_square_foot, median_square_feet,
            total_listing_count, pending_ratio] AS figures
    FROM kept_listings
    QUALIFY row_number() OVER (PARTITION BY zip, month_start, landed_at ORDER BY line_no DESC) = 1
), changes AS (
    SELECT *
    FROM landings
    QUALIFY figures IS DISTINCT FROM
            lag(figures) OVER (PARTITION BY zip, month_start ORDER BY landed_at)
)
SELECT zip, month_start, (row_number() OVER by_landing)::INT AS version_no, landed_at AS valid_from,
       lead(landed_at) OVER by_landing AS valid_to, median_listing_price, active_listing_count
FROM changes
WINDOW by_landing AS (PARTITION BY zip, month_start ORDER BY landed_at)
