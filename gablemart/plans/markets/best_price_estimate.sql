-- uses: house_price_fact, source_prices, named_places
WITH own AS (
    SELECT *
    FROM source_prices
    QUALIFY row_number() OVER (
        PARTITION BY zip, year
        ORDER BY list_position(['index', 'sale', 'appraisal', 'listing'], price_source)) = 1
), grid AS (
    SELECT zip, year, price, price_source,
           CASE WHEN state IS NOT NULL AND city IS NOT NULL
                THEN median(price) OVER (PARTITION BY year, state, city) END AS of_city,
           CASE WHEN state IS NOT NULL
                THEN median(price) OVER (PARTITION BY year, state) END AS of_state
    FROM (SELECT *, unnest((SELECT list(DISTINCT year) FROM house_price_fact)) AS year
          FROM named_places)
    LEFT JOIN own USING (zip, year)
)
SELECT zip, year, coalesce(price, of_city, of_state) AS price,
       CASE WHEN price_source IS NOT NULL THEN price_source
            WHEN of_city IS NOT NULL THEN 'city'
            WHEN of_state IS NOT NULL THEN 'state'
            ELSE 'none' END AS basis
FROM grid
