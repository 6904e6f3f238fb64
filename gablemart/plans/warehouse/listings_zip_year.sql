-- uses: kept_listings
SELECT zip, year(month_start)::INT AS year,
       avg(median_listing_price) AS median_list_price,
       avg(average_listing_price) AS avg_list_price,
       coalesce(sum(active_listing_count), 0) AS active_list_count,
       avg(median_days_on_market) AS median_dom,
       coalesce(sum(new_listing_count), 0) AS new_list_count,
       coalesce(sum(price_increased_count), 0) AS price_increase_count,
       coalesce(sum(price_reduced_count), 0) AS price_reduced_count,
       coalesce(sum(pending_listing_count), 0) AS pending_list_count,
       avg(median_listing_price_per_square_foot) AS median_list_price_per_square_foot,
       avg(median_square_feet) AS median_square_feet,
       coalesce(sum(total_listing_count), 0) AS total_list_count,
       avg(pending_ratio) AS pending_ratio
FROM kept_listings
GROUP BY ALL
