-- uses: parsed_sales
WITH running AS (
    SELECT state_code, year, median_sale_price AS price,
           sum(homes_sold) OVER (PARTITION BY state_code, year ORDER BY price) AS so_far,
           sum(homes_sold) OVER (PARTITION BY state_code, year) AS total
    FROM parsed_sales
    WHERE state_code IS NOT NULL AND year IS NOT NULL AND median_sale_price > 0 AND homes_sold > 0
)
SELECT state_code, year, max(total) AS homes_sold,
       min(price) FILTER (so_far >= 0.25 * total) AS p25,
       min(price) FILTER (so_far >= 0.5 * total) AS p50,
       min(price) FILTER (so_far >= 0.75 * total) AS p75
FROM running
GROUP BY ALL
