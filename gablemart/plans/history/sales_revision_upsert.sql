-- uses: parsed_sales
SELECT table_id, property_type, period_end, line_no, region, last_updated, median_sale_price,
       median_list_price, median_ppsf, homes_sold, pending_sales, new_listings, inventory,
       avg_sale_to_list
FROM parsed_sales
WHERE table_id IS NOT NULL AND property_type IS NOT NULL AND period_end IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_id, property_type, period_end
                           ORDER BY last_updated DESC NULLS LAST, line_no DESC) = 1
