SELECT line_no, region, property_type, period_end, median_sale_price, median_list_price,
       median_ppsf, homes_sold, pending_sales, new_listings, inventory, avg_sale_to_list
FROM sale_periods
