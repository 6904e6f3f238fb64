-- uses: source_prices
SELECT now.zip, now.year, now.price_source, now.price, now.price / earlier.price AS ratio_1y,
       base_year,
       CASE WHEN now.year > base_year
            THEN power(now.price / base_price, 1 / (now.year - base_year)) END AS annual_ratio
FROM source_prices AS now
JOIN (SELECT zip, price_source, min(year) AS base_year, arg_min(price, year) AS base_price
      FROM source_prices
      GROUP BY ALL) USING (zip, price_source)
LEFT JOIN source_prices AS earlier
    ON earlier.zip = now.zip AND earlier.price_source = now.price_source
   AND earlier.year = now.year - 1
