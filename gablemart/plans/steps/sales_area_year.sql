-- uses: parsed_sales
SELECT table_id, year,
       avg(COLUMNS('^median_.*')) AS '\0',
       coalesce(sum(COLUMNS('homes_sold|pending_sales|new_listings|inventory')), 0) AS '\0',
       avg(avg_sale_to_list) AS avg_sale_to_list
FROM parsed_sales
WHERE table_id IS NOT NULL AND year IS NOT NULL
GROUP BY table_id, year
