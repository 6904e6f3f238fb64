-- uses: parsed_sales
WITH sold AS (
    SELECT zip, year,
           coalesce(nullif(translate(trim(property_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                     'abcdefghijklmnopqrstuvwxyz'), ''), 'unknown') AS kind,
           sum(homes_sold) AS homes,
           sum(homes_sold * median_sale_price) FILTER (median_sale_price > 0)
               / sum(homes_sold) FILTER (median_sale_price > 0) AS sale_price
    FROM parsed_sales
    WHERE zip IS NOT NULL AND year IS NOT NULL AND homes_sold > 0
    GROUP BY ALL
)
SELECT zip, year, kind AS property_type, homes AS homes_sold,
       homes / sum(homes) OVER (PARTITION BY zip, year) AS sold_share, sale_price
FROM sold
