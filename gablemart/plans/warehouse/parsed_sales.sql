-- Every sale row with its ZIP and year, each null if unreadable, and with NaN as null.
SELECT line_no, table_id, region, state_code, parent_metro_region, property_type, period_begin,
       period_end,
       if(isnan(COLUMNS('median_.*|homes_sold|pending_sales|new_listings|inventory|avg_.*')), NULL,
          COLUMNS('median_.*|homes_sold|pending_sales|new_listings|inventory|avg_.*')) AS '\0',
       last_updated,
       CASE WHEN regexp_full_match(split_part(region, ': ', 2), ' *[0-9]{1,18} *')
            THEN trim(split_part(region, ': ', 2))::BIGINT END AS zip,
       year(period_end)::INT AS year
FROM sale_periods
