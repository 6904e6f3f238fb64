-- uses: parsed_sales
SELECT strftime(run_time, '%Y-%m-%d_%H-%M-%S') AS snapshot_label, zip, year,
       avg(median_sale_price) AS median_sale_price,
       avg(median_list_price) AS median_list_price,
       avg(median_ppsf) AS median_ppsf,
       coalesce(sum(homes_sold), 0) AS homes_sold,
       coalesce(sum(pending_sales), 0) AS pending_sales,
       coalesce(sum(new_listings), 0) AS new_listings,
       coalesce(sum(inventory), 0) AS inventory,
       avg(avg_sale_to_list) AS avg_sale_to_list,
       is_latest
FROM parsed_sales
JOIN (VALUES (TIMESTAMP '2022-01-01', false),
             (TIMESTAMP '2023-01-01', false),
             (TIMESTAMP '2024-01-01', true)) AS runs(run_time, is_latest)
    ON is_latest OR last_updated < run_time
WHERE zip IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
