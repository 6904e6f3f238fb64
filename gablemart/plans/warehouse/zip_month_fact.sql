-- uses: parsed_sales, kept_listings, unpivot_dates
SELECT *
FROM (SELECT zip, date_trunc('month', period_end)::DATE AS month_start,
             avg(median_sale_price) AS sale_price, coalesce(sum(homes_sold), 0) AS homes_sold
      FROM parsed_sales
      WHERE zip IS NOT NULL AND period_end IS NOT NULL
      GROUP BY ALL)
FULL JOIN (SELECT zip, month_start, avg(median_listing_price) AS list_price,
                  coalesce(sum(active_listing_count), 0) AS active_listings
           FROM kept_listings
           GROUP BY ALL) USING (zip, month_start)
FULL JOIN (SELECT zip, date_trunc('month', month_end)::DATE AS month_start,
                  avg(home_value) AS home_value
           FROM unpivot_dates
           WHERE zip IS NOT NULL
           GROUP BY ALL) USING (zip, month_start)
