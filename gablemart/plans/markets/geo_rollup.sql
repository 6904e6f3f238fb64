-- uses: house_price_fact, named_places
SELECT geo_level,
       CASE WHEN geo_level IN ('county', 'state') THEN state END AS state,
       CASE WHEN geo_level = 'county' THEN county END AS county,
       CASE WHEN geo_level = 'metro' THEN metro END AS metro,
       year,
       count(*) AS zip_count,
       coalesce(sum(value_count_uad), 0) AS appraisal_count,
       coalesce(sum(homes_sold_redfin), 0) AS homes_sold,
       avg(median_sale_price_redfin) AS sale_price,
       avg(median_list_price_realtor) AS list_price,
       avg(zhvi_usd_dominated_zillow) AS home_value
FROM (SELECT *, unnest(['county', 'metro', 'state', 'nation']) AS geo_level
      FROM house_price_fact
      LEFT JOIN named_places USING (zip))
GROUP BY ALL
